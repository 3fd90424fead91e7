"""Shared subqueries for the reference DuckDB SQL."""

READINGS = """(
    SELECT *, strftime(recorded_at, '%Y-%m') AS month_key FROM emissions WHERE isfinite(emission_value)
)"""

SERIES = """(
    SELECT *, TRY_CAST(month_key[1:4] AS INT) * 12 + TRY_CAST(month_key[6:7] AS INT) - 1 AS month
    FROM stored_totals
    WHERE isfinite(total_emissions) AND regexp_full_match(month_key, '[0-9]{4}-(0[1-9]|1[0-2])')
)"""


def month_label(month_number: str) -> str:
    """Return a SQL expression that formats a month number as ``YYYY-MM``."""
    return f"printf('%04d-%02d', ({month_number}) // 12, ({month_number}) % 12 + 1)"


def with_parsed_json(relation: str, json_col: str) -> str:
    """Return a subquery adding ``doc`` (``json_col`` if it is a strict JSON object) and its two fields to ``relation``.

    DuckDB also accepts trailing commas, NaN and duplicate keys, so those are checked separately.
    """
    return rf"""(
    WITH candidate AS MATERIALIZED (
        SELECT *, CASE
            WHEN NOT json_valid({json_col}) OR NOT regexp_matches({json_col}, '^\s*\{{') THEN NULL
            WHEN regexp_matches(regexp_replace({json_col}, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
                THEN NULL
            ELSE {json_col} END AS loose
        FROM {relation}
    ), repeating AS (
        SELECT DISTINCT loose FROM (SELECT DISTINCT loose FROM candidate) c, json_tree(c.loose) node
        GROUP BY loose, node.parent, node.key HAVING count(*) > 1
    ), checked AS (
        SELECT * EXCLUDE (loose), CASE WHEN loose NOT IN (SELECT loose FROM repeating) THEN loose END AS doc
        FROM candidate
    )
    SELECT *,
        doc ->> '$.organizationId' AS organization_text,
        json_type(doc, '$.organizationId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS organization_is_number,
        doc ->> '$.value' AS value_text,
        json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS value_is_number
    FROM checked
)"""


DECODED = rf"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN organization IS NULL OR organization NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_organization'
        WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_value'
        ELSE 'ok' END AS reason
    FROM (
        SELECT *,
            CASE WHEN organization_is_number OR regexp_full_match(organization_text, '[+-]?[0-9]+')
                THEN trunc(TRY_CAST(organization_text AS DOUBLE)) END AS organization,
            CASE WHEN regexp_full_match(value_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value_text AS DOUBLE) END AS amount
        FROM {with_parsed_json("topic_messages", "payload")}
    )
)"""

VALID_MESSAGES = rf"""(
    SELECT partition_id, message_offset, appended_at, payload,
        TRY_CAST(organization AS BIGINT) AS organization_id,
        amount AS emission_value,
        strftime(appended_at, '%Y-%m') AS month_key,
        list_contains(json_keys(doc), 'timestamp') AS has_time,
        CASE WHEN regexp_full_match(
                doc ->> '$.timestamp', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}Z')
            AND (doc ->> '$.timestamp')[1:4] <> '0000'
            AND TRY_CAST((doc ->> '$.timestamp')[1:10] AS DATE) IS NOT NULL
        THEN (doc ->> '$.timestamp')[1:7] END AS event_month
    FROM {DECODED} WHERE reason = 'ok'
)"""


def _nonzero_integer(field: str) -> str:
    digits = rf"regexp_extract({field}_text, '^[ \t\n\r\f\v]*([+-]?[0-9]+)', 1)"
    number = f"trunc(TRY_CAST(CASE WHEN {field}_is_number THEN {field}_text ELSE {digits} END AS DOUBLE))"
    return f"CASE WHEN isfinite({number}) THEN nullif({number}, 0) END"


VALIDATED_SUBMISSIONS = f"""(
    SELECT *, strftime(received_at, '%Y-%m') AS month_key, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN organization IS NULL OR amount IS NULL THEN 'missing_field'
        WHEN organization_id IS NULL THEN 'unknown_organization'
        ELSE 'stored' END AS reason
    FROM (
        SELECT *, {_nonzero_integer("organization")} AS organization, {_nonzero_integer("value")} AS amount
        FROM {with_parsed_json("(SELECT DISTINCT * FROM submissions)", "body")}
    ) LEFT JOIN organizations ON organization_id = TRY_CAST(organization AS INT)
)"""
