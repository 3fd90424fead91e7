"""Reference DuckDB SQL for the queries in :mod:`carbontally.plans.ingestion`."""

from carbontally.plans.common_sql import VALIDATED_SUBMISSIONS

INGEST_SUBMISSIONS = f"""
SELECT submission_id,
    CASE reason WHEN 'stored' THEN 200 WHEN 'unknown_organization' THEN 500 ELSE 400 END AS status,
    reason,
    CASE WHEN reason = 'stored' THEN organization_id END AS organization_id,
    CASE WHEN reason = 'stored' THEN amount END AS emission_value,
    CASE WHEN reason = 'stored' THEN (SELECT greatest(max(emission_id), 0) FROM emissions)
        + row_number() OVER (PARTITION BY reason ORDER BY received_at, submission_id) END AS emission_id
FROM {VALIDATED_SUBMISSIONS}
"""

INGEST_SUBMISSIONS_STREAM = f"""
SELECT organization_id, count(*) AS published_rows, sum(amount) AS published_total,
    count(*) AS stored_rows, sum(amount) AS stored_total
FROM {VALIDATED_SUBMISSIONS} WHERE reason = 'stored' GROUP BY ALL
"""

SUBMISSIONS_TO_REPORT = f"""
SELECT organization_id, month_key, organization_name, sum(amount) AS total_emissions,
    row_number() OVER (ORDER BY month_key DESC, organization_id) AS row_no
FROM {VALIDATED_SUBMISSIONS} WHERE reason = 'stored' GROUP BY organization_id, month_key, organization_name
"""

REJECTION_RATES = f"""
SELECT received_at::DATE AS received_day, reason, count(*) AS submissions,
    count(*) / sum(count(*)) OVER (PARTITION BY received_at::DATE) AS day_share
FROM {VALIDATED_SUBMISSIONS} GROUP BY received_at::DATE, reason
"""

TRUNCATION_LOSS = f"""
SELECT organization_id, month_key, count(*) AS submissions,
    count(*) FILTER (sent <> trunc(sent) AND abs(sent) > 1) AS cut,
    count(*) FILTER (abs(sent) > 0 AND abs(sent) < 1) AS dropped,
    sum(trunc(sent)) AS kept_total, sum(abs(sent - trunc(sent))) AS lost_total
FROM (SELECT *, TRY_CAST(value_text AS DOUBLE) AS sent FROM {VALIDATED_SUBMISSIONS})
WHERE value_is_number AND isfinite(sent) AND organization_id IS NOT NULL GROUP BY ALL
"""
