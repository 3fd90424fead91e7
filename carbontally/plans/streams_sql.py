"""DuckDB reference SQL for the final results of the queries in :mod:`carbontally.plans.streams`."""

from carbontally.plans.common_sql import (
    DECODED,
    READINGS,
    SERIES,
    VALID_MESSAGES,
    month_label,
)
from carbontally.plans.topic_sql import SAVED_POSITIONS

MONTHLY_TOTALS_STREAM = f"""
SELECT organization_id, month_key, sum(total_emissions) AS total_emissions
FROM (SELECT * FROM stored_totals UNION ALL SELECT organization_id, month_key, emission_value FROM {VALID_MESSAGES})
GROUP BY ALL
"""

EVENT_TIME_TOTALS_STREAM = f"""
SELECT organization_id, coalesce(event_month, m.month_key) AS month_key, count(*) AS messages,
    sum(emission_value) AS total_emissions, count(*) FILTER (m.month_key > event_month) AS late_messages
FROM {VALID_MESSAGES} m GROUP BY 1, 2
"""

WALL_CLOCK_TOTALS_STREAM = f"""
SELECT organization_id, count(*) AS messages, sum(emission_value) AS total_emissions,
    strftime(make_timestamp(epoch_us(now())), '%Y-%m') AS first_month, first_month AS last_month
FROM {VALID_MESSAGES} GROUP BY organization_id
"""

REBUILD_TOTALS_FROM_TOPIC = f"""
SELECT organization_id, month_key, count(*) AS messages, sum(emission_value) AS total_emissions
FROM {VALID_MESSAGES} GROUP BY ALL
"""

RUNNING_TOTALS = REBUILD_TOTALS_FROM_TOPIC

TOTALS_DATABASE_UPSERT = f"""
SELECT organization_id, month_key, added.total_emissions + coalesce(kept.total_emissions, 0) AS total_emissions
FROM ({REBUILD_TOTALS_FROM_TOPIC}) added
LEFT JOIN (SELECT * FROM stored_totals WHERE isfinite(total_emissions)) kept USING (organization_id, month_key)
"""

PARALLEL_TOTALS_WRITERS = f"""
SELECT organization_id, month_key, sum(total_emissions) AS total_emissions
FROM (
    SELECT organization_id, month_key, total_emissions FROM {SERIES}
    UNION ALL SELECT organization_id, month_key, emission_value FROM {VALID_MESSAGES}
) GROUP BY ALL
"""

REPLAY_QUARANTINE = f"""
SELECT organization_id, month_key, outcome, CASE WHEN outcome <> 'held' THEN total_emissions END AS total_emissions,
    CASE WHEN outcome = 'held' THEN messages ELSE 0 END AS held_messages
FROM (
    SELECT *, CASE WHEN organization_id IN (1, 2, 3) THEN 'direct'
        WHEN organization_id IN (SELECT organization_id FROM organizations) THEN 'replayed' ELSE 'held' END AS outcome
    FROM ({REBUILD_TOTALS_FROM_TOPIC})
)
"""

TOPIC_TAP_STREAM = f"""
SELECT partition_id, message_offset, payload
FROM topic_messages LEFT JOIN (SELECT * FROM {SAVED_POSITIONS} WHERE consumer_group = 'tap') USING (partition_id)
WHERE next_offset IS NULL OR message_offset >= next_offset
"""

TOPIC_RATE_STREAM = f"""
SELECT partition_id, date_trunc('minute', appended_at) AS minute_start, count(*) AS messages,
    count(*) FILTER (reason <> 'ok') AS invalid, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM {DECODED} GROUP BY ALL
"""

UNSTORED_MESSAGES_STREAM = f"""
SELECT partition_id, message_offset, organization_id, emission_value FROM {VALID_MESSAGES} m
WHERE NOT has_time AND NOT EXISTS (
    SELECT 1 FROM emissions e WHERE e.organization_id = m.organization_id AND e.emission_value = m.emission_value
        AND recorded_at BETWEEN appended_at AND appended_at + INTERVAL 5 SECOND
)
"""

ROLLING_DAY_TOTALS_STREAM = f"""
SELECT organization_id, time_bucket(INTERVAL 6 HOUR, recorded_at) - to_hours(6 * back) AS window_start,
    count(*) AS readings, sum(emission_value) AS total_emissions
FROM {READINGS}, range(4) AS steps (back) GROUP BY ALL
"""

REPORTING_SESSIONS_STREAM = f"""
WITH marked AS (
    SELECT *, coalesce(recorded_at > lag(recorded_at) OVER (PARTITION BY organization_id ORDER BY recorded_at)
        + INTERVAL 30 MINUTE, true) AS opens
    FROM {READINGS}
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY organization_id ORDER BY recorded_at) AS session FROM marked
)
SELECT organization_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end,
    count(*) AS readings, sum(emission_value) AS total_emissions
FROM numbered GROUP BY organization_id, session
"""

YEAR_OVERRUN_STREAM = f"""
SELECT r.organization_id, r.month_key, r.total AS total_emissions, s.total_emissions AS baseline,
    r.total / s.total_emissions AS ratio
FROM (SELECT organization_id, month_key, sum(emission_value) AS total FROM {READINGS} GROUP BY ALL) r
JOIN {SERIES} s ON s.organization_id = r.organization_id AND {month_label("s.month + 12")} = r.month_key
WHERE s.total_emissions > 0 AND r.total - s.total_emissions > 0.001
"""
