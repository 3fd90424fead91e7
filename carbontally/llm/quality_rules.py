"""Heuristic quality rules, with results recorded in a ledger of text metrics and failure bitmasks.

Texts are scanned once, by :func:`rule_ledger`. A policy is a mask over the failure bits, so applying a different
policy or running a rule ablation needs only the stored ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    count,
    getbit,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from carbontally.llm.runtime import (
    broadcast_if_small,
    per_text,
    to_struct_array,
    texts_to_bytes,
)
from carbontally.llm.words import TokenizedTexts, unique_counts, segment_sums
from carbontally.schemas import LONG, schema
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import AppendTable, BatchId

_WINDOW_WORDS = 8
_LEDGER_KEY = ["doc_id", "text_hash"]
_LEDGER_WRITER = "rules"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of eight that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_echo_words": "words that equal the word before",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. Stored ledgers depend on ``bit``, so assign a new bit whenever the rule changes."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str = "n_words"
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


RULES = (
    Rule(0, "too_few_words", lambda metrics: metrics["n_words"] < 20),
    Rule(1, "repeated_passages", _exceeds_percent("n_repeat_words", 30)),
    Rule(2, "many_symbols", _exceeds_percent("n_symbols", 25)),
    Rule(3, "short_words", _exceeds_percent("n_words", 50, "word_chars")),
    Rule(4, "long_words", _exceeds_percent("word_chars", 2000)),
    Rule(
        5,
        "few_letters",
        lambda metrics: 100 * metrics["n_letter_words"] < 60 * metrics["n_words"],
    ),
    Rule(6, "shouting", _exceeds_percent("n_capital_words", 50)),
    Rule(7, "stuttering", _exceeds_percent("n_echo_words", 30)),
    Rule(8, "repeated_lines", _exceeds_percent("n_dup_lines", 30, "n_lines")),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
STRICT_POLICY = Policy("strict-1", (*STANDARD_POLICY.rules, "repeated_lines"))


def _measure_texts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.split(texts)
    vocab_bytes, offsets = texts_to_bytes(words.vocabulary)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.only(~np.asarray(pc.ascii_is_space(lines.vocabulary)))
    distinct_lines, _ = unique_counts(lines.owners << 32 | lines.codes)
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(segment_sums(_IS_SYMBOL[vocab_bytes], offsets)),
        n_dup_lines=lines.counts
        - np.bincount(distinct_lines >> 32, minlength=len(texts)),
        n_repeat_words=segment_sums(words.repeated(_WINDOW_WORDS), words.bounds),
        n_lines=lines.counts,
        n_letter_words=words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        n_capital_words=words.total(pc.utf8_is_upper(words.vocabulary)),
        n_echo_words=segment_sums(words.echoes(), words.bounds),
    )


def _measurements_column() -> Column:
    return per_text(
        _measure_texts, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )


def _failure_bitmask(metrics: Column) -> Column:
    return sum(
        when(rule.fails(metrics), 1 << rule.bit).otherwise(0).cast("long")
        for rule in RULES
    )


def rule_ledger(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's ``keys``, the :data:`MEASUREMENTS` of its full text and its ``failure_bits``.

    A null or empty text has 0 for every metric and fails only ``too_few_words``. Rows with duplicate or null ids
    are processed normally.
    """
    with_metrics = docs.select(*keys, _measurements_column().alias("measured"))
    return with_metrics.select(
        *keys, "measured.*", _failure_bitmask(col("measured")).alias("failure_bits")
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and ``failed_rules`` (limited to that policy) to the ledger."""
    failure_bits = col("failure_bits")
    failed_rules = [
        when(getbit(failure_bits, lit(rule.bit)) == 1, rule.name)
        for rule in RULES
        if rule.name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(failure_bits),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each ``rule``, count the failing documents and the impact of adding it to or removing it from the policy.

    ``documents_changed`` and ``words_changed`` cover documents that fail this rule and no other rule in the policy.
    ``fails_with`` is the bitmask of other rules that fail on any of the same documents. An empty ledger returns no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(
        *[
            struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("flag"))
            for rule in RULES
        ]
    )
    failure_bits = col("failure_bits")
    flag = col("flag")
    fails_rule = failure_bits.bitwiseAND(flag) != 0
    is_only_failure = failure_bits.bitwiseAND(flag.bitwiseOR(policy.mask)) == flag
    return (
        pattern_counts.select("*", inline(rules))
        .groupBy("rule", (flag.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                "documents_failing"
            ),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "documents_changed"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "words_changed"
            ),
            bit_or(when(fails_rule, failure_bits.bitwiseXOR(flag)).otherwise(0)).alias(
                "fails_with"
            ),
        )
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single scan without storing a ledger."""
    with_metrics = docs.select(
        struct("*").alias("row"), _measurements_column().alias("measured")
    )
    return with_metrics.filter(policy.keeps(_failure_bitmask(col("measured")))).select(
        "row.*"
    )


def _exclude_ledger_entries(docs: DataFrame, entries: DataFrame) -> DataFrame:
    entries = broadcast_if_small(entries.select(*_LEDGER_KEY))
    join_condition = docs["doc_id"].eqNullSafe(entries["doc_id"]) & (
        xxhash64(docs["text"]) == entries["text_hash"]
    )
    return docs.join(entries, join_condition, "left_anti")


def update_ledger(docs: DataFrame, ledger_dir: str | SharedPath) -> DataFrame:
    """Compute metrics for rows missing from the ledger in ``ledger_dir``, append them atomically and return the full ledger.

    Entries are keyed by ``doc_id`` and ``text_hash``, so an edited text is measured again, and texts with duplicate or
    null ids each get their own entry. Other columns are ignored, and empty input adds no rows.
    """
    ledger_schema = schema(
        **dict.fromkeys([*_LEDGER_KEY, *MEASUREMENTS, "failure_bits"], LONG)
    )
    table = AppendTable(docs.sparkSession, ledger_dir, ledger_schema)
    last_batch = table.last_portions().get(_LEDGER_WRITER)
    new_docs = _exclude_ledger_entries(docs, table.read()) if last_batch else docs
    keyed_docs = new_docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    table.append(
        rule_ledger(keyed_docs, _LEDGER_KEY),
        BatchId(_LEDGER_WRITER, last_batch.number + 1 if last_batch else 0),
    )
    return table.read()


def filter_by_ledger(
    docs: DataFrame, ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Drop the rows that fail the policy according to a ledger from :func:`update_ledger`, without recomputing metrics."""
    return _exclude_ledger_entries(
        docs, ledger.filter(~policy.keeps(col("failure_bits")))
    )
