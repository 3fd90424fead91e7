"""DuckDB SQL equivalents of the queries in :mod:`carbontally.plans.totals`."""

from carbontally.plans.common_sql import READINGS, VALID_MESSAGES

_COPIED_AT = "TIMESTAMP '2024-10-10 00:00:00'"


def _raw_totals_sql(condition: str) -> str:
    return f"""(
    SELECT organization_id, month_key, sum(emission_value) AS raw_total FROM {READINGS} WHERE {condition} GROUP BY ALL
)"""


MONTHLY_TOTALS = f"""
SELECT organization_id, month_key, count(*) AS readings, sum(emission_value) AS total_emissions
FROM {READINGS} GROUP BY ALL
"""

TOTALS_REPORT = """
SELECT *, row_number() OVER (ORDER BY month_key DESC, organization_id) AS row_no FROM stored_totals ORDER BY row_no
"""

TOTALS_BY_MONTH = "SELECT *, dense_rank() OVER (ORDER BY month_key DESC) AS month_rank FROM stored_totals"

ORG_MONTH_RANGE = (
    "SELECT * FROM stored_totals WHERE organization_id = 1 AND month_key >= '2024-01'"
)

PARTITION_TOTALS_TABLE = "SELECT * FROM stored_totals"

ADDITIVE_UPSERT = f"""
SELECT organization_id, month_key, coalesce(total_emissions, 0) + coalesce(raw_total, 0) AS total_emissions,
    CASE WHEN raw_total IS NULL THEN 'kept' WHEN s.total_emissions IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored_totals s FULL JOIN {_raw_totals_sql(f"recorded_at >= {_COPIED_AT}")} USING (organization_id, month_key)
"""

REPAIR_TOTALS = f"""
SELECT *, false AS rebuilt FROM stored_totals WHERE month_key NOT IN (SELECT month_key FROM {READINGS})
UNION ALL SELECT *, true FROM {_raw_totals_sql("true")}
"""

PARTITION_ADMISSION = f"""
SELECT CASE WHEN organization_id IN (1, 2, 3) THEN organization_id::VARCHAR ELSE 'refused' END AS destination,
    month_key, count(*) AS messages, count(DISTINCT organization_id) AS organizations,
    sum(emission_value) AS total_emissions
FROM {VALID_MESSAGES} GROUP BY ALL
"""

ORPHAN_TOTALS = """
SELECT organization_id, count(*) AS months, min(month_key) AS first_month, max(month_key) AS last_month,
    coalesce(sum(total_emissions) FILTER (isfinite(total_emissions)), 0) AS total_emissions
FROM stored_totals ANTI JOIN organizations USING (organization_id) GROUP BY ALL
"""

RECONCILE_STORED_TOTALS = f"""
WITH raw AS {_raw_totals_sql(f"recorded_at < {_COPIED_AT}")}, kept AS (
    SELECT organization_id, month_key, total_emissions AS stored_total FROM stored_totals
    WHERE isfinite(total_emissions) AND month_key IN (SELECT month_key FROM raw)
)
SELECT organization_id, month_key, stored_total, raw_total,
    coalesce(stored_total, 0) - coalesce(raw_total, 0) AS difference,
    CASE WHEN raw_total IS NULL THEN 'stored_only' WHEN stored_total IS NULL THEN 'raw_only'
        WHEN abs(difference) <= 0.001 THEN 'equal' WHEN difference > 0 THEN 'too_high' ELSE 'too_low' END AS verdict
FROM kept FULL JOIN raw USING (organization_id, month_key)
"""
