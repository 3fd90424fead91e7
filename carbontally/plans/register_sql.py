"""DuckDB reference SQL for the queries in :mod:`carbontally.plans.register`."""

from carbontally.plans.common_sql import READINGS

# Inserted organizations get the run's timestamp, which this query represents as null.
SEEDED_REGISTER = """
SELECT *, false AS inserted FROM organizations
UNION ALL
SELECT organization_id, min(organization_name), NULL, true
FROM organization_roster ANTI JOIN organizations USING (organization_id)
WHERE organization_id IS NOT NULL AND organization_name IS NOT NULL GROUP BY organization_id
"""

DELETE_ORGANIZATIONS = """
SELECT organization_id,
    CASE WHEN organization_id NOT IN (SELECT organization_id FROM organizations) THEN 'unknown'
        WHEN readings > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
    readings, stored_months
FROM (
    SELECT organization_id,
        (SELECT count(*) FROM emissions e WHERE e.organization_id = c.organization_id) AS readings,
        (SELECT count(*) FROM stored_totals t WHERE t.organization_id = c.organization_id) AS stored_months
    FROM (SELECT DISTINCT organization_id FROM organization_changes
          WHERE change_kind = 'delete' AND organization_id IS NOT NULL) c
)
"""

REKEY_ORGANIZATIONS = """
WITH first_per_old AS (
    SELECT * FROM organization_changes
    WHERE change_kind = 'rekey' AND new_organization_id IS NOT NULL
        AND organization_id IN (SELECT organization_id FROM organizations)
        AND new_organization_id NOT IN (SELECT organization_id FROM organizations)
    QUALIFY row_number() OVER (PARTITION BY organization_id ORDER BY change_id) = 1
), applied AS (
    SELECT * FROM first_per_old QUALIFY row_number() OVER (PARTITION BY new_organization_id ORDER BY change_id) = 1
)
SELECT emission_id, coalesce(new_organization_id, organization_id) AS organization_id, recorded_at, emission_value,
    new_organization_id IS NOT NULL AS moved
FROM emissions LEFT JOIN applied USING (organization_id)
"""

RESOLVE_ID_CHAINS = """
WITH RECURSIVE links AS (
    SELECT organization_id, arg_min(new_organization_id, change_id) AS target FROM organization_changes
    WHERE change_kind = 'rekey' AND organization_id <> new_organization_id GROUP BY organization_id
), ended AS (
    SELECT organization_id, target AS final_id, 1::BIGINT AS hops FROM links
    WHERE target NOT IN (SELECT organization_id FROM links)
    UNION ALL
    SELECT links.organization_id, final_id, hops + 1 FROM links JOIN ended ON links.target = ended.organization_id
)
SELECT organization_id, final_id, hops, final_id IS NULL AS cyclic FROM links LEFT JOIN ended USING (organization_id)
"""

TOTALS_UNDER_FINAL_IDS = f"""
SELECT coalesce(final_id, organization_id) AS organization_id, month_key,
    sum(total_emissions) AS total_emissions, count(*) AS merged_ids
FROM stored_totals LEFT JOIN ({RESOLVE_ID_CHAINS}) USING (organization_id) GROUP BY 1, 2
"""

EMISSIONS_WITH_ORGANIZATION = (
    "SELECT * FROM emissions JOIN organizations USING (organization_id)"
)

ORGANIZATION_OVERVIEW = f"""
SELECT organization_id, organization_name, count(emission_id) AS readings, count(DISTINCT month_key) AS active_months,
    coalesce(sum(emission_value), 0) AS total_emissions, min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM organizations LEFT JOIN {READINGS} USING (organization_id) GROUP BY ALL
"""

ORGANIZATION_DOCUMENTS = f"""
SELECT organization_id, recorded_at::DATE AS reading_day, organization_name,
    list(struct_pack(emission_id, recorded_at, emission_value) ORDER BY recorded_at, emission_id) AS readings
FROM organizations JOIN {READINGS} USING (organization_id) GROUP BY ALL
"""

ORGANIZATION_DOCUMENT_PAGES = f"""
SELECT organization_id, reading_day, page_no, organization_name,
    readings[100 * page_no + 1 : 100 * page_no + 100] AS readings
FROM (SELECT *, unnest(range((len(readings) + 99) // 100)) AS page_no FROM ({ORGANIZATION_DOCUMENTS}))
"""

COHORT_ACTIVITY = """
WITH members AS (
    SELECT organization_id, created_at, strftime(created_at, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY strftime(created_at, '%Y-%m')) AS cohort_size
    FROM organizations
)
SELECT cohort_month, strftime(recorded_at, '%Y-%m') AS month_key,
    date_diff('month', created_at, recorded_at)::INT AS age_months, cohort_size,
    count(DISTINCT organization_id) AS active, count(DISTINCT organization_id) / cohort_size AS active_share
FROM members JOIN emissions USING (organization_id) GROUP BY 1, 2, 3, 4
"""
