"""Queries that run the LLM operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    length,
    lit,
    lower,
    struct,
    try_sum,
    when,
)

from carbontally.llm import quality_rules
from carbontally.llm.decontamination import find_leaks, flag_contaminated
from carbontally.llm.embedding_duplicates import embedding_duplicate_groups
from carbontally.llm.html_extraction import extract_main_text
from carbontally.llm.licenses import scan_licenses
from carbontally.llm.near_duplicates import near_duplicate_groups
from carbontally.llm.packing import split_into_pieces, pack_pieces
from carbontally.llm.quality_classifier import fit_grade_model, grade_documents
from carbontally.llm.token_counts import count_tokens
from carbontally.llm.token_files import read_token_files, write_token_files
from carbontally.llm.tokenizer import Tokenizer
from carbontally.llm.toxicity import fit_toxicity, score_toxicity
from carbontally.llm.vector_codes import fit_codebooks
from carbontally.llm.vectors import is_valid_vector
from carbontally.operators.joins import lookup_join
from carbontally.sources.dataset import get_table_path
from carbontally.sources.scratch import resolve_output_dir, stored

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
GOOD_GRADE = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the holdout set: a deterministic 25% of ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir)
    scores = score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and its results under the base and standard policies."""
    results = quality_rules.apply_policy(
        stored(quality_rules.rule_ledger(read_corpus_table(spark, data_dir)))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = [
        name for name in results.columns if name not in (*leading_cols, "kept")
    ]
    return results.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each rule alone removes, or would remove, under the standard policy."""
    return quality_rules.compute_rule_ablations(
        quality_rules.rule_ledger(read_corpus_table(spark, data_dir))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited benchmark item."""
    docs = read_corpus_table(spark, data_dir)
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a good grade and holdout flag."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_grade_model(docs, _read_training_labels(spark, data_dir))
    return grade_documents(docs, model, GOOD_GRADE).withColumn("held_out", held_out())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir), Tokenizer.load(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. Uses a new, empty cache if ``cache_dir`` is omitted."""
    cache_path = resolve_output_dir(spark, cache_dir, "token-counts")
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(COUNTING_TOKENIZER),
        cache_path,
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def _checksums(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<u4")
    offsets = lists.offsets.to_numpy()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to ORC in ``output_dir``, then read them back for each document's offset and checksum."""
    output_path = resolve_output_dir(spark, output_dir, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(TRAINING_TOKENIZER),
        output_path,
    )
    checksum = arrow_udf(_checksums, "bigint")("ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at cosine similarity 0.9, and whether it is kept."""
    return embedding_duplicate_groups(read_corpus_table(spark, data_dir, "embeddings"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 4-byte code, quantization error, per-label total error and codebook hash."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    columns = [
        "vec_id",
        struct("label").alias("label"),
        codebooks.encode().alias("encoded"),
    ]
    codes = stored(
        embeddings.filter(is_valid_vector("embedding"))
        .select(*columns)
        .select("vec_id", "label", "encoded.*")
    )
    total_error = when(count("error") == count("*"), try_sum("error"))
    label_errors = stored(codes.groupBy("label").agg(total_error.alias("label_error")))
    return lookup_join(codes, label_errors, ["label"], "inner", ["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
