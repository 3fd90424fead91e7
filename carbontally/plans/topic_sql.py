"""DuckDB reference SQL for the queries in :mod:`carbontally.plans.topic`."""

from carbontally.plans.common_sql import (
    DECODED,
    READINGS,
    VALID_MESSAGES,
    with_parsed_json,
)

DECODE_MESSAGES = f"""
SELECT partition_id, message_offset, reason,
    CASE WHEN reason = 'ok' THEN TRY_CAST(organization AS BIGINT) END AS organization_id,
    CASE WHEN reason = 'ok' THEN amount END AS emission_value,
    CASE WHEN reason = 'ok' THEN strftime(appended_at, '%Y-%m') END AS month_key
FROM {DECODED}
"""

PAYLOAD_SHAPES = f"""
WITH messages AS MATERIALIZED {with_parsed_json("topic_messages", "payload")}, fields AS (
    SELECT doc, string_agg(field.key || ':' || CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type) END, ',' ORDER BY field.key) AS listed
    FROM (SELECT DISTINCT doc FROM messages) m, json_each(m.doc) field GROUP BY doc
)
SELECT CASE WHEN doc IS NULL THEN 'invalid' ELSE '{{' || coalesce(listed, '') || '}}' END AS shape,
    count(*) AS messages, min(appended_at) AS first_at, max(appended_at) AS last_at
FROM messages LEFT JOIN fields USING (doc) GROUP BY ALL
"""

MISBOOKED_MONTHS = f"""
SELECT organization_id, month_key AS booked_month, event_month,
    count(*) AS messages, sum(emission_value) AS total_emissions
FROM {VALID_MESSAGES} WHERE event_month <> month_key GROUP BY ALL
"""

LOAD_TRAFFIC_SPLIT = f"""
SELECT organization_id, month_key,
    count(*) FILTER (NOT has_time) AS route_messages,
    coalesce(sum(emission_value) FILTER (NOT has_time), 0) AS route_total,
    count(*) FILTER (has_time) AS bypass_messages,
    coalesce(sum(emission_value) FILTER (has_time), 0) AS bypass_total
FROM {VALID_MESSAGES} GROUP BY ALL
"""

REDELIVERED_TOTALS = f"""
SELECT organization_id, month_key, count(*) AS messages, sum(emission_value) AS total_emissions
FROM (
    SELECT * FROM {VALID_MESSAGES}
    QUALIFY appended_at <= INTERVAL 10 SECOND
        + lag(appended_at) OVER (PARTITION BY partition_id, payload ORDER BY appended_at, message_offset)
) GROUP BY ALL
"""

HEAVY_ORGANIZATIONS = f"""
SELECT month_key, organization_id, count(*) AS messages,
    (sum(count(*)) OVER (PARTITION BY month_key))::BIGINT AS month_messages
FROM {VALID_MESSAGES} GROUP BY month_key, organization_id QUALIFY messages * 100 >= month_messages
"""

OFFSET_GAPS = """
SELECT partition_id, earlier + 1 AS first_missing, message_offset - 1 AS last_missing,
    message_offset - earlier - 1 AS missing
FROM (SELECT *, lag(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) AS earlier
      FROM topic_messages)
WHERE message_offset > earlier + 1
"""

SAVED_POSITIONS = """(
    SELECT consumer_group, partition_id, next_offset FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
)"""

_MESSAGES_PER_GROUP = "(SELECT * FROM topic_messages, (SELECT DISTINCT consumer_group FROM consumer_commits))"

CONSUMER_LAG = f"""
SELECT consumer_group, partition_id, next_offset, max(message_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR message_offset >= next_offset) AS pending,
    min(appended_at) FILTER (next_offset IS NULL OR message_offset >= next_offset) AS oldest_pending_at
FROM {_MESSAGES_PER_GROUP} LEFT JOIN {SAVED_POSITIONS} USING (consumer_group, partition_id) GROUP BY ALL
"""

CONSUMER_REWINDS = """
WITH moves AS (
    SELECT consumer_group, partition_id, committed_at,
        lag(max(next_offset)) OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at) AS from_offset,
        max(next_offset) AS to_offset
    FROM consumer_commits GROUP BY consumer_group, partition_id, committed_at
)
SELECT *, (
    SELECT count(*) FROM topic_messages m
    WHERE m.partition_id = moves.partition_id AND message_offset >= to_offset AND message_offset < from_offset
) AS repeated_messages
FROM moves WHERE to_offset < from_offset
"""

CONSUME_LATENCY = f"""
WITH passed AS (
    SELECT DISTINCT consumer_group, partition_id, next_offset,
        min(committed_at) OVER (PARTITION BY consumer_group, partition_id ORDER BY next_offset DESC) AS done_at
    FROM consumer_commits
), waits AS (
    SELECT m.consumer_group, appended_at::DATE AS appended_day, CASE WHEN done_at IS NOT NULL
        THEN greatest(epoch_us(done_at) - epoch_us(appended_at), 0) / 1e6 END AS seconds
    FROM {_MESSAGES_PER_GROUP} m ASOF LEFT JOIN passed p
        ON m.consumer_group = p.consumer_group AND m.partition_id = p.partition_id
        AND m.message_offset < p.next_offset
)
SELECT consumer_group, appended_day, count(seconds) AS done, count(*) - count(seconds) AS pending,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM waits GROUP BY ALL
"""

_READINGS_IN_SPAN = f"""(
    SELECT * FROM {READINGS} WHERE recorded_at
        BETWEEN (SELECT min(appended_at) FROM topic_messages) AND (SELECT max(appended_at) FROM topic_messages)
)"""

RECONCILE_TOPIC_WITH_RAW = f"""
WITH topic AS (
    SELECT organization_id, month_key, count(*) AS n, sum(emission_value) AS total
    FROM {VALID_MESSAGES} WHERE NOT has_time GROUP BY ALL
), raw AS (
    SELECT organization_id, month_key, count(*) AS n, sum(emission_value) AS total
    FROM {_READINGS_IN_SPAN} GROUP BY ALL
)
SELECT organization_id, month_key,
    coalesce(topic.n, 0) AS messages, coalesce(topic.total, 0) AS topic_total,
    coalesce(raw.n, 0) AS readings, coalesce(raw.total, 0) AS raw_total,
    CASE WHEN raw.n IS NULL THEN 'topic_only' WHEN topic.n IS NULL THEN 'raw_only'
        WHEN topic.n = raw.n AND abs(topic.total - raw.total) <= 0.001 THEN 'equal' ELSE 'differs' END AS verdict
FROM topic FULL JOIN raw USING (organization_id, month_key)
"""

REPUBLISH_MISSING = f"""
SELECT emission_id, organization_id, recorded_at, emission_value FROM {_READINGS_IN_SPAN} r
WHERE NOT EXISTS (
    SELECT 1 FROM {VALID_MESSAGES} m
    WHERE NOT has_time AND m.organization_id = r.organization_id AND m.emission_value = r.emission_value
        AND appended_at BETWEEN recorded_at - INTERVAL 5 SECOND AND recorded_at
)
"""

PUBLISH_EMISSIONS = rf"""
WITH printed AS (
    SELECT *, abs(emission_value)::VARCHAR AS text FROM {READINGS}
), split AS (
    SELECT *, replace(split_part(text, 'e', 1), '.', '') AS digits,
        coalesce(TRY_CAST(split_part(text, 'e', 2) AS INT), 0) AS exponent
    FROM printed
)
SELECT emission_id, '{{"organizationId":' || organization_id || ',"value":'
    || CASE WHEN emission_value < 0 THEN '-' ELSE '' END
    || CASE WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
        WHEN exponent > 0 THEN rpad(digits, exponent + 1, '0')
        ELSE regexp_replace(text, '\.0$', '') END
    || ',"timestamp":"' || strftime(recorded_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}}' AS payload
FROM split
"""
