"""DuckDB reference SQL for the queries in :mod:`carbontally.plans.series`."""

from carbontally.plans.common_sql import SERIES, month_label

TOTALS_ROLLUP = f"""
SELECT organization, period_key, count(*) AS stored_rows, sum(total_emissions) AS total_emissions
FROM {SERIES},
    unnest([organization_id::VARCHAR, 'all']) AS who (organization),
    unnest([month_key[1:4] || '-Q' || (month % 12 // 3 + 1), month_key[1:4], 'all']) AS span (period_key)
GROUP BY ALL
"""

_TWELVE_MONTHS = ", ".join(
    f"max(total_emissions) FILTER (month % 12 = {month_index})"
    for month_index in range(12)
)

ANNUAL_STATEMENT = f"""
SELECT organization_id, (month // 12)::INT AS report_year, organization_name, [{_TWELVE_MONTHS}] AS monthly,
    sum(total_emissions) AS total_emissions,
    first(month % 12 + 1 ORDER BY total_emissions DESC, month)::INT AS peak_month
FROM {SERIES} LEFT JOIN organizations USING (organization_id) GROUP BY ALL
"""

PERIOD_CHANGES = f"""
WITH series AS {SERIES}
SELECT s.organization_id, s.month_key, s.total_emissions,
    m.total_emissions AS previous_total, y.total_emissions AS year_ago_total,
    (s.total_emissions - m.total_emissions) / nullif(abs(m.total_emissions), 0) AS month_change,
    (s.total_emissions - y.total_emissions) / nullif(abs(y.total_emissions), 0) AS year_change
FROM series s
LEFT JOIN series m ON m.organization_id = s.organization_id AND m.month = s.month - 1
LEFT JOIN series y ON y.organization_id = s.organization_id AND y.month = s.month - 12
"""

CUMULATIVE_TOTALS = f"""
WITH series AS {SERIES}
SELECT s.organization_id, s.month_key,
    sum(e.total_emissions) FILTER (e.month // 12 = s.month // 12) AS year_to_date,
    sum(e.total_emissions) AS trailing_total, count(*)::INT AS trailing_months
FROM series s JOIN series e ON e.organization_id = s.organization_id AND e.month BETWEEN s.month - 11 AND s.month
GROUP BY ALL
"""

TOP_EMITTERS = f"""
SELECT month_key, (row_number() OVER (w ORDER BY total_emissions DESC, organization_id))::INT AS rank_no,
    organization_id, organization_name, total_emissions,
    CASE WHEN sum(total_emissions) OVER w > 0 THEN total_emissions / sum(total_emissions) OVER w END AS month_share
FROM {SERIES} LEFT JOIN organizations USING (organization_id)
WINDOW w AS (PARTITION BY month_key) QUALIFY rank_no <= 10
"""

REPORTING_GAPS = f"""
WITH series AS {SERIES}, expected AS (
    SELECT organization_id, unnest(generate_series(min(month), (SELECT max(month) FROM series))) AS month
    FROM series GROUP BY organization_id
), missing AS (
    SELECT *, month - row_number() OVER (PARTITION BY organization_id ORDER BY month) AS stretch
    FROM expected ANTI JOIN series USING (organization_id, month)
)
SELECT organization_id, {month_label("min(month)")} AS first_missing, {month_label("max(month)")} AS last_missing,
    count(*)::INT AS months, max(month) = (SELECT max(month) FROM series) AS ongoing
FROM missing GROUP BY organization_id, stretch
"""

FILL_MISSING_MONTHS = f"""
WITH series AS {SERIES}, expected AS (
    SELECT organization_id, unnest(generate_series(min(month), max(month))) AS month FROM series GROUP BY 1
)
SELECT e.organization_id, {month_label("e.month")} AS month_key,
    CASE WHEN a.month = b.month THEN a.total_emissions ELSE a.total_emissions
        + (b.total_emissions - a.total_emissions) * (e.month - a.month) / (b.month - a.month) END AS total_emissions,
    a.month <> b.month AS estimated
FROM expected e
ASOF JOIN series a ON a.organization_id = e.organization_id AND e.month >= a.month
ASOF JOIN series b ON b.organization_id = e.organization_id AND e.month <= b.month
"""

EMISSION_TRENDS = f"""
WITH series AS {SERIES}
SELECT organization_id, count(*) AS months, avg(total_emissions) AS mean_total,
    CASE WHEN abs(regr_slope(total_emissions, month)) < 1e-6 THEN 0 ELSE regr_slope(total_emissions, month) END AS slope
FROM series WHERE month < (SELECT max(month) FROM series) GROUP BY organization_id HAVING count(*) >= 6
"""
