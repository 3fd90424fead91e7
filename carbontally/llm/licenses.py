"""License detection by k-gram diagonal voting, using only built-in Spark functions.

Each rolling word k-gram of a document is joined on its hash to an index of template k-grams. A match votes for the
diagonal ``text position - template position``. An exact copy puts all its votes on one diagonal, while each inserted
or deleted word shifts later votes to an adjacent one, so nearby diagonals are merged as far as ``min_score`` allows.
Candidate spans with enough votes are then verified against their templates by word-level edit distance.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    inline_outer,
    lag,
    levenshtein,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from carbontally.llm.license_templates import TEMPLATES, Template
from carbontally.llm.runtime import broadcast_if_small
from carbontally.sources.scratch import stored

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = "".join(
    chr(code_point) for code_point in range(1, 128) if not chr(code_point).isalnum()
)
_NGRAM_SIZE = 3
_NEIGHBOURS = 4
_MIN_VOTE_FRACTION = 0.25
_MIN_FUZZY_MATCH_WORDS = 8
_MAX_TEMPLATE_WORDS = 500_000
# Each distinct template word is encoded as one character from this code point up, so Spark's levenshtein counts words.
_FIRST_SYMBOL = 0x100
# Sentinel gram emitted once per row. It matches no template and lets the same scan return each row's word count.
_ROW_COUNT_SENTINEL = 0
_MATCH_COLUMNS = ["key", "template", "exact", "k", "length"]


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lower-casing only A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(
        split(replace(coalesce(normalized, lit("")), lit("\x00"), lit(" ")), " "), ""
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Validate template sizes and return the template table and its k-gram sizes. A two-word phrase is one 2-gram."""
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.translate(lowercase_map))
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        symbols = {
            word: chr(_FIRST_SYMBOL + idx)
            for idx, word in enumerate(dict.fromkeys(words))
        }
        rows.append(
            {
                "template": template_id,
                "label": template.label,
                "base": template.base,
                "exact": template.base or len(words) < _MIN_FUZZY_MATCH_WORDS,
                "k": min(len(words), _NGRAM_SIZE),
                "length": len(words),
                "words": words,
                "vocabulary": list(symbols),
                "symbols": list(symbols.values()),
                "spelled": "".join(map(symbols.get, words)),
            }
        )
    if not 0 < sum(row["length"] for row in rows) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast, so they must have from 1 to {_MAX_TEMPLATE_WORDS} words in all"
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows)), sorted(
        {row["k"] for row in rows}
    )


def _ngram_hash(k: int) -> Column:
    """Hash the ``k`` words starting at position ``place``."""
    return xxhash64(
        lit(k), *[get("words", col("place") + offset) for offset in range(k)]
    )


def _explode_positions(last: Column) -> Column:
    # explode_outer stops Spark from adding an empty-array filter, which would tokenize the text a second time.
    return explode_outer(sequence(lit(0), greatest(last, lit(0)))).alias("place")


def _count_diagonal_votes(
    docs: DataFrame, templates: DataFrame, gram_sizes: list[int]
) -> DataFrame:
    """Count ``votes`` per document, template and diagonal. For a null template, this is the document's row count."""
    gram_index = templates.select(
        "*", _explode_positions(col("length") - col("k"))
    ).select(
        coalesce(*[when(col("k") == k, _ngram_hash(k)) for k in gram_sizes]).alias(
            "gram"
        ),
        col("place").alias("template_place"),
        *["template", "exact", "k", "length"],
    )
    sentinel_gram = when(col("place") == 0, lit(_ROW_COUNT_SENTINEL).cast("long"))
    grams = (
        docs.select("key", "doc_id", tokenize_words(col("text")).alias("words"))
        .select(
            "*",
            F.size("words").cast("long").alias("n_words"),
            _explode_positions(F.size("words") - gram_sizes[0]),
        )
        .withColumn(
            "gram", explode(array(*map(_ngram_hash, gram_sizes), sentinel_gram))
        )
    )
    sentinel_row = docs.sparkSession.range(
        _ROW_COUNT_SENTINEL, _ROW_COUNT_SENTINEL + 1
    ).toDF("gram")
    matches = grams.join(
        broadcast(gram_index.unionByName(sentinel_row, allowMissingColumns=True)),
        "gram",
    )
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return matches.groupBy(*_MATCH_COLUMNS, "doc_id", "n_words", diagonal).agg(
        count("*").alias("votes"),
        F.min("place").alias("first_vote"),
        F.max("place").alias("last_vote"),
    )


def _find_candidate_spans(diagonals: DataFrame, min_score: float) -> DataFrame:
    """Return the candidate start and end position of each template, for bands of diagonals with enough votes.

    A band bridges the longest insertion that can still reach ``min_score``. A band that wide may also absorb a spurious
    match or the next occurrence, so its parts (clusters of nearby diagonals) are emitted as candidates too.
    """
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    is_near = ~col("exact") & (gap <= _NEIGHBOURS)
    can_bridge_gap = ~col("exact") & (1 - gap / (col("length") + gap) >= min_score)
    boundary_flags = diagonals.withColumns(
        {
            "part": when(is_near, 0).otherwise(1),
            "band": when(is_near | can_bridge_gap, 0).otherwise(1),
        }
    )
    banded = boundary_flags.withColumns(
        {name: F.sum(name).over(diagonal_window) for name in ("part", "band")}
    )
    exploded = banded.withColumn("whole", explode(array(lit(False), lit(True))))
    spans = exploded.groupBy(
        *_MATCH_COLUMNS,
        "band",
        "whole",
        when(~col("whole"), col("part")).alias("only_part"),
    ).agg(
        F.sum("votes").alias("votes"),
        (F.min("part") < F.max("part")).alias("has_parts"),
        greatest(min_by("diagonal", "first_vote"), lit(0)).alias("first_word"),
        (max_by("diagonal", "last_vote") + col("length")).alias("end_word"),
    )
    min_votes = (col("length") - col("k") + 1) * when(col("exact"), 1.0).otherwise(
        _MIN_VOTE_FRACTION
    )
    is_candidate = (col("votes") >= min_votes) & (col("has_parts") | ~col("whole"))
    return spans.filter(is_candidate).select(
        "key", "template", "band", "whole", "first_word", "end_word"
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a join key hashed from id and text, so null and duplicate ids need no special handling."""
    key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))
    return docs.select("doc_id", "text", key.alias("key"))


def _scan(
    docs: DataFrame, templates: Sequence[Template], min_score: float
) -> tuple[DataFrame, DataFrame]:
    """Return the verified spans, and a DataFrame of ``key``, ``doc_id`` and ``n_words`` for each input row."""
    docs, (table, gram_sizes) = _with_row_key(docs), _build_template_table(
        docs.sparkSession, templates
    )
    diagonals = stored(_count_diagonal_votes(docs, table, gram_sizes))
    is_sentinel = col("template").isNull()
    rows = diagonals.filter(is_sentinel).withColumn(
        "copy", explode(sequence(lit(1), col("votes").cast("int")))
    )
    candidates = stored(
        _find_candidate_spans(diagonals.filter(~is_sentinel), min_score)
    )
    return _verify_spans(docs, table, candidates, min_score), rows.select(
        "key", "doc_id", "n_words"
    )


def _verify_spans(
    docs: DataFrame, table: DataFrame, candidates: DataFrame, min_score: float
) -> DataFrame:
    # Collect each document's spans into one row so it is tokenized only once. The text length bounds the row size.
    spans_by_doc = candidates.groupBy("key").agg(
        collect_list(
            struct("template", "band", "whole", "first_word", "end_word")
        ).alias("spans")
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    tokenized = candidate_docs.join(spans_by_doc, "key").select(
        "key", "doc_id", "spans", tokenize_words(col("text")).alias("text_words")
    )

    def with_words(span: Column) -> Column:
        size = greatest(span["end_word"] - span["first_word"], lit(0))
        return span.withField(
            "found", F.slice("text_words", span["first_word"] + 1, size)
        )

    spans = tokenized.select(
        "key", "doc_id", inline_outer(transform("spans", with_words))
    )
    symbols = transform(
        "found",
        lambda word: get("symbols", array_position("vocabulary", word).cast("int") - 1),
    )
    distance = levenshtein(array_join(symbols, "", "?"), "spelled")
    # Report a band as a single span only if it scores higher than each of its parts.
    use_whole_band = max_by("whole", struct("score", ~col("whole"))).over(
        Window.partitionBy("key", "template", "band")
    )
    return (
        spans.join(broadcast(table), "template")
        .withColumn("score", 1 - distance / greatest(F.size("found"), "length"))
        .filter(col("score") >= when(col("exact"), 1.0).otherwise(min_score))
        .withColumn("as_whole", use_whole_band)
        .filter(col("whole") == col("as_whole"))
        .withColumn("end_word", col("first_word") + F.size("found"))
        .select("key", "doc_id", "label", "base", "first_word", "end_word", "score")
    )


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``label``, ``base``, ``first_word``, ``end_word``, ``score``.

    The score is 1 minus the normalized word-level edit distance. Base phrases and templates of fewer than eight words
    must match exactly. Null and empty texts have no spans, and the spans of duplicate rows are returned once.
    """
    return _scan(docs, templates, min_score)[0].drop("key")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Aggregate license matches for each row of ``docs``, including rows with duplicate or null ids.

    ``n_base`` counts base phrase matches, and ``first_word`` and ``last_word`` are their minimum and maximum start
    positions, or null if there are none. ``base_labels`` and ``labels`` are sorted and comma-separated, and ``score``
    is the highest span score. A null or empty text has no words, no labels and a score of 0. Other columns are ignored
    regardless of name, and empty input yields an empty result.
    """
    spans, word_counts = _scan(docs, templates, min_score)

    def when_base(column: str) -> Column:
        return when(col("base"), col(column))

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_summary = spans.groupBy("key").agg(
        count_if("base").alias("n_base"),
        F.min(when_base("first_word")).alias("first_word"),
        F.max(when_base("first_word")).alias("last_word"),
        concat_labels(when_base("label")).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(match_summary, "key", "left").drop("key").fillna(defaults)
