"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`carbontally.plans.readings`."""

from carbontally.plans.common_sql import READINGS

LATEST_EMISSIONS = """
SELECT *, (row_number() OVER (ORDER BY recorded_at DESC, emission_id DESC))::INT AS row_no
FROM emissions QUALIFY row_no <= 5
"""

LATEST_PER_ORGANIZATION = """
SELECT organization_id,
    (row_number() OVER (PARTITION BY organization_id ORDER BY recorded_at DESC, emission_id DESC))::INT AS row_no,
    emission_id, recorded_at, emission_value
FROM emissions QUALIFY row_no <= 5
"""

PER_MINUTE_COUNTS = """
SELECT date_trunc('minute', recorded_at) AS minute_start, count(*) AS readings FROM emissions GROUP BY ALL
"""

RECENT_MINUTES = f"""
SELECT *, (row_number() OVER (ORDER BY minute_start DESC))::INT AS row_no FROM ({PER_MINUTE_COUNTS}) QUALIFY row_no <= 5
"""

SUSPECTED_RETRIES = f"""
SELECT emission_id, organization_id, emission_value, lag(emission_id) OVER w AS previous_id,
    (epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER w)) / 1e6 AS gap_seconds
FROM {READINGS}
WINDOW w AS (PARTITION BY organization_id, emission_value ORDER BY recorded_at, emission_id)
QUALIFY gap_seconds <= 10
"""


def _percentile(column: str, percent: int) -> str:
    return f"list({column} ORDER BY {column})[(count(*) * {percent} + 99) // 100]"


OUTLIER_READINGS = f"""
WITH medians AS (
    SELECT organization_id, {_percentile("emission_value", 50)} AS median_value FROM {READINGS} GROUP BY 1
), deviations AS (
    SELECT *, abs(emission_value - median_value) AS deviation FROM {READINGS} JOIN medians USING (organization_id)
), spreads AS (
    SELECT organization_id, {_percentile("deviation", 50)} AS spread FROM deviations GROUP BY 1
)
SELECT emission_id, organization_id, emission_value, median_value, spread
FROM deviations JOIN spreads USING (organization_id) WHERE spread > 0 AND deviation > 10 * spread
"""

VALUE_PERCENTILES = f"""
SELECT organization_id, year(recorded_at)::INT AS report_year, count(*) AS readings, min(emission_value) AS lowest,
    {_percentile("emission_value", 50)} AS p50,
    {_percentile("emission_value", 90)} AS p90,
    {_percentile("emission_value", 99)} AS p99,
    max(emission_value) AS highest, avg(emission_value) AS mean_value
FROM {READINGS} GROUP BY 1, 2
"""
