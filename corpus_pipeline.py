"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. The first four filter documents and preserve all columns,
including extra ones, and all five accept an empty table. Each stage documents how it handles edge cases.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from carbontally.llm.decontamination import find_leaks, filter_uncontaminated
from carbontally.llm.near_duplicates import deduplicate_documents, near_duplicate_groups
from carbontally.llm.packing import split_into_pieces, pack_pieces
from carbontally.llm.quality_classifier import fit_grade_model, filter_by_grade
from carbontally.llm.quality_rules import filter_by_ledger, update_ledger
from carbontally.llm.queries import GOOD_GRADE, TRAINING_TOKENIZER, read_corpus_table
from carbontally.llm.tokenizer import Tokenizer
from carbontally.sources.scratch import (
    resolve_output_dir,
    temporarily_stored,
    working_steps,
)

RULE_LEDGER_CONF = "spark.carbontally.ruleLedger"


def drop_poorly_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the ``labels`` table rates as more likely low quality than high.

    Rows are scored on text alone, with null treated as empty. If no document is labeled, all rows are kept.
    """
    return filter_by_grade(
        docs,
        fit_grade_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        GOOD_GRADE,
    )


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy. Only the text is checked; null or empty text fails.

    Metrics and failure bitmasks are persisted in a ledger, by default a new one in shared storage. A ledger set via
    ``spark.carbontally.ruleLedger`` is updated incrementally, so later runs measure only new and modified documents.
    """
    ledger_dir = resolve_output_dir(
        spark, spark.conf.get(RULE_LEDGER_CONF, None), "rule-ledger"
    )
    return filter_by_ledger(docs, update_ledger(docs, ledger_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with a null ID or no words are kept."""
    return deduplicate_documents(docs, near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text contains a ``benchmark`` item. Rows with a null ID or no words are kept."""
    return filter_uncontaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token IDs and its position in a packed sequence.

    Null text is encoded as a single EOS token. ``doc_id`` is the only input column retained.
    """
    pieces = split_into_pieces(docs, Tokenizer.load(TRAINING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", drop_poorly_graded),
    ("quality_rules", drop_rule_failures),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read.

    A stage's input and intermediate tables are deleted once its output is written, so at most two copies exist at once.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in filter_stages:
            with cleanup_stack.pop_all(), working_steps():
                docs = cleanup_stack.enter_context(
                    temporarily_stored(stage(spark, docs, sf_dir))
                )
        with working_steps() as persist_result:
            return persist_result(last_stage(spark, docs, sf_dir))
