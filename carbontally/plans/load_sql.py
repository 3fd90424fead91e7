"""DuckDB reference SQL for the queries in :mod:`carbontally.plans.load`."""

_SENDS = "(SELECT DISTINCT * FROM send_log)"
_THROUGHPUT = """CASE WHEN end_time > started_at
        THEN (successful::HUGEINT * 1000000 // (epoch_us(end_time) - epoch_us(started_at)))::BIGINT END"""

DELIVERY_SUMMARY = f"""
SELECT run_id, total, successful, failed, started_at AS start_time, end_time, {_THROUGHPUT} AS throughput,
    coalesce(list_sort(errors), []) AS errors, successful + failed >= total AS complete
FROM (
    SELECT run_id, started_at, coalesce(number_of_messages, 100000) AS total,
        count(*) FILTER (ok) AS successful, count(*) FILTER (NOT ok) AS failed, max(finished_at) AS end_time,
        list(DISTINCT error_text) FILTER (NOT ok AND error_text IS NOT NULL) AS errors
    FROM load_runs LEFT JOIN {_SENDS} USING (run_id) GROUP BY ALL
)
"""

DELIVERY_SUMMARY_PAGES = f"""
SELECT run_id, page_no, total, successful, failed, start_time, end_time, throughput,
    errors[100 * page_no + 1 : 100 * page_no + 100] AS errors, complete
FROM (SELECT *, unnest(range(greatest((len(errors) + 99) // 100, 1))) AS page_no FROM ({DELIVERY_SUMMARY}))
"""

DELIVERY_PROGRESS = f"""
WITH batches AS (
    SELECT run_id, (seq - (seq % 1000 + 1000) % 1000) // 1000 AS batch_no,
        count(*) FILTER (ok) AS good, count(*) FILTER (NOT ok) AS bad, max(finished_at) AS finished_at
    FROM {_SENDS} GROUP BY ALL
), so_far AS (
    SELECT run_id, batch_no, (sum(good) OVER w)::BIGINT AS successful, (sum(bad) OVER w)::BIGINT AS failed,
        max(finished_at) OVER w AS end_time
    FROM batches WINDOW w AS (PARTITION BY run_id ORDER BY batch_no)
)
SELECT run_id, batch_no, successful + failed AS processed, coalesce(number_of_messages, 100000) AS total,
    successful, failed, {_THROUGHPUT} AS throughput
FROM so_far JOIN load_runs USING (run_id)
"""

DELIVERY_ERRORS = f"""
SELECT coalesce(error_text, '') AS error_text, count(*) AS failures, count(DISTINCT run_id) AS runs,
    min(finished_at) AS first_at, max(finished_at) AS last_at
FROM {_SENDS} WHERE NOT ok GROUP BY 1
"""

DELIVERY_OUTAGES = f"""
WITH failures AS (
    SELECT *, seq IS DISTINCT FROM lag(seq) OVER (PARTITION BY run_id ORDER BY seq) + 1 AS opens
    FROM {_SENDS} WHERE NOT ok
), labeled AS (
    SELECT *, max(seq) FILTER (opens) OVER (PARTITION BY run_id ORDER BY seq) AS first_seq FROM failures
)
SELECT run_id, first_seq, count(*) AS failures, min(finished_at) AS first_at, max(finished_at) AS last_at
FROM labeled GROUP BY ALL HAVING count(*) >= 2
"""
