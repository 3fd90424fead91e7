"""DuckDB reference SQL for the queries in :mod:`carbontally.plans.raw_table`."""

# Lines without a timestamp default to the load time, which this query represents as null.
IMPORT_OUTCOMES = """
WITH checked AS (
    SELECT *, CASE
        WHEN organization_id IS NULL OR emission_value IS NULL THEN 'missing_field'
        WHEN NOT isfinite(emission_value) THEN 'not_finite'
        WHEN organization_id NOT IN (SELECT organization_id FROM organizations) THEN 'unknown_organization'
    END AS problem FROM emission_imports
), judged AS (
    SELECT *, coalesce(problem, CASE
        WHEN emission_id IS NULL THEN 'stored'
        WHEN emission_id IN (SELECT emission_id FROM emissions)
            OR line_id > min(line_id) OVER (PARTITION BY emission_id, problem) THEN 'duplicate_id'
        ELSE 'stored' END) AS outcome
    FROM checked
)
SELECT line_id, outcome,
    CASE WHEN outcome = 'stored' THEN coalesce(
        emission_id,
        greatest((SELECT max(emission_id) FROM emissions), (SELECT max(emission_id) FROM emission_imports), 0)
            + row_number() OVER (PARTITION BY outcome, emission_id IS NULL ORDER BY line_id)) END AS stored_id,
    CASE WHEN outcome = 'stored' THEN recorded_at END AS stored_at
FROM judged
"""

CONSTRAINT_AUDIT = """
SELECT line_id, list_filter([
    CASE WHEN emission_id IS NULL THEN 'null_emission_id' END,
    CASE WHEN organization_id IS NULL THEN 'null_organization_id' END,
    CASE WHEN recorded_at IS NULL THEN 'null_recorded_at' END,
    CASE WHEN emission_value IS NULL THEN 'null_emission_value' END,
    CASE WHEN organization_id IS NOT NULL AND organization_id NOT IN (SELECT organization_id FROM organizations)
        THEN 'unknown_organization' END
], lambda rule: rule IS NOT NULL) AS violations
FROM emission_imports WHERE len(violations) > 0
"""

DUPLICATE_KEYS = """
SELECT emission_id, bool_or(line_id IS NULL) AS in_table, count(line_id) AS staged_lines,
    min(line_id) AS first_line_id,
    count(DISTINCT (organization_id, recorded_at, emission_value + 0.0::DOUBLE)) AS versions
FROM (SELECT * FROM emission_imports UNION ALL BY NAME SELECT * FROM emissions)
WHERE emission_id IS NOT NULL GROUP BY emission_id HAVING count(*) > 1
"""

COMPACT_RAW_TABLE = """
SELECT strftime(recorded_at, '%Y-%m') AS month_key, count(*) AS readings,
    count(DISTINCT organization_id) AS organizations, min(emission_id) AS first_id, max(emission_id) AS last_id,
    coalesce(sum(emission_value) FILTER (isfinite(emission_value)), 0) AS total_emissions
FROM emissions GROUP BY ALL
"""

EXTRACT_RAW_TABLE = "SELECT * FROM emissions WHERE isfinite(emission_value)"
