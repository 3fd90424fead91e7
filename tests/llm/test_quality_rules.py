"""Tests for the quality rule ledger, filtering policies and rule ablations."""

from __future__ import annotations

from pyspark.sql.functions import lit

from carbontally.llm import queries, queries_sql
from carbontally.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    filter_by_ledger,
    filter_by_policy,
    rule_ledger,
    update_ledger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_leading_columns_match_sql,
    documents,
    write_corpus_with_edge_cases,
    generate_text,
    words,
)
from tests.support import get_executed_plan, collect_sorted_tuples

# Synthetic texts, keyed by the rules they fail.
TEXTS_BY_FAILED_RULE = {
    "": generate_text(60, 0),
    "too_few_words": generate_text(19, 1),
    "repeated_passages": f"{generate_text(10, 2)} {generate_text(30, 3)} {generate_text(10, 2)}",
    "many_symbols": " ".join(f"{word}***" for word in words(40, 4)),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 12 for word in words(40, 5)),
    "few_letters": " ".join(map(str, range(100, 140))),
    "shouting": generate_text(40, 6).upper(),
    "stuttering": " ".join(f"{word} {word} {word}" for word in words(20, 7)),
    "repeated_lines": "\n".join(
        [generate_text(40, 8), "hello there", "hello there", "hello there"]
    ),
    "many_symbols,shouting": " ".join(f"{word}$$" for word in words(40, 9)).upper(),
}


def test_base_measurements_match_reference_sql(spark, medium_dir, tmp_path):
    thirty_percent_repeated = (
        f"{generate_text(9, 'a')} {generate_text(42, 'b')} {generate_text(9, 'a')}"
    )
    data_dir = write_corpus_with_edge_cases(
        medium_dir, tmp_path, thirty_percent_repeated, *TEXTS_BY_FAILED_RULE.values()
    )
    results_df = queries.quality_rule_verdicts(spark, data_dir)
    assert_leading_columns_match_sql(
        results_df, queries_sql.BASE_MEASUREMENTS, data_dir
    )
    assert results_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_sets_its_own_bit(spark):
    actual = collect_sorted_tuples(
        apply_policy(
            rule_ledger(documents(spark, enumerate(TEXTS_BY_FAILED_RULE.values()))),
            STRICT_POLICY,
        ),
        "doc_id",
        "failed_rules",
    )
    assert [rules for _, rules in actual] == list(TEXTS_BY_FAILED_RULE)
    assert len({rule.bit for rule in RULES}) == len(RULES)


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    rule_ledger(
        documents(spark, enumerate(TEXTS_BY_FAILED_RULE.values()))
    ).write.parquet(str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert [
        apply_policy(ledger_df, policy).filter("kept").count()
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ] == [9, 2, 1]
    assert "Python" not in get_executed_plan(compute_rule_ablations(ledger_df))
    ablations = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(compute_rule_ablations(ledger_df))
    }
    assert ablations["shouting"] == (True, 2, 1, 40, 1 << 2) and ablations[
        "many_symbols"
    ] == (True, 2, 1, 40, 1 << 6)
    assert ablations["repeated_lines"] == (False, 1, 1, 46, 0)


def test_ledger_updates_incrementally_and_matches_single_pass_filter(
    spark, tmp_path, no_broadcast
):
    clean_text = TEXTS_BY_FAILED_RULE[""]
    rows = [
        *enumerate(TEXTS_BY_FAILED_RULE.values()),
        (None, clean_text),
        (None, None),
        (70, clean_text),
        (70, clean_text),
        (70, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["text_hash", "failure_bits"], lit("extra"))
    )
    assert collect_sorted_tuples(update_ledger(documents(spark, []), tmp_path)) == []
    ledger_df = update_ledger(docs_df, tmp_path)
    for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY):
        filtered_df = filter_by_ledger(docs_df, ledger_df, policy)
        assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
            filtered_df
        ) == collect_sorted_tuples(filter_by_policy(docs_df, policy))
        assert "EvalPython" not in get_executed_plan(filtered_df)

    updated_df = documents(spark, [(0, "now too short"), *rows[1:], (71, clean_text)])
    ledger_df = update_ledger(updated_df, tmp_path)
    assert ledger_df.count() == len(rows) + 2 and collect_sorted_tuples(
        filter_by_ledger(updated_df, ledger_df)
    ) == collect_sorted_tuples(filter_by_policy(updated_df))


def test_handles_nulls_duplicates_and_empty_input(spark):
    clean_text = TEXTS_BY_FAILED_RULE[""]
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:3]),
            (None, clean_text),
            (7, clean_text),
            (7, clean_text),
        ],
    )
    assert collect_sorted_tuples(
        rule_ledger(docs_df), "doc_id", "n_words", "failure_bits"
    ) == [
        (None, 60, 0),
        (0, 0, 1),
        (1, 0, 1),
        (2, 0, 1),
        (7, 60, 0),
        (7, 60, 0),
    ]
    assert collect_sorted_tuples(filter_by_policy(docs_df)) == collect_sorted_tuples(
        docs_df.filter("length(text) > 20")
    )
    assert get_executed_plan(filter_by_policy(docs_df)).count("ArrowEvalPython") == 1
    assert (
        collect_sorted_tuples(compute_rule_ablations(rule_ledger(documents(spark, []))))
        == []
    )


def test_keeps_high_quality_documents_that_pass_base_rules(spark, medium_dir):
    labelled_df = queries.quality_rule_verdicts(spark, medium_dir).join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()
    assert labelled_df.filter("quality = 0 AND kept").isEmpty()
