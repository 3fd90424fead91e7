"""Generate load test traffic and report delivery metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from carbontally.functions.clock import epoch_micros, format_iso_millis
from carbontally.functions.numbers import (
    floor_div,
    rate_per_second,
    deterministic_randint,
)
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordered import (
    row_number,
    with_window_columns,
    running_max,
    running_sum,
    with_page_no,
)
from carbontally.operators.wire import with_payload
from carbontally.session import get_shuffle_partitions
from carbontally.sources.scratch import stored

# Load run defaults, used unless the request overrides them.
DEFAULT_MESSAGES = 100_000
DEFAULT_ORGANIZATIONS = (1, 2, 3)
VALUE_BOUND = 1000
SENDS_PER_BATCH = 1000

# Runs are split into successively smaller chunks, so that large runs cannot overload a single task or array.
_CHUNK_SIZES = (2**26, 2**12)


def _requested_messages() -> Column:
    return coalesce("number_of_messages", lit(DEFAULT_MESSAGES))


def with_random_reading(
    df: DataFrame, organizations: Column, seed: Column | int, *id_cols: str
) -> DataFrame:
    """Add an id from the ``organizations`` array and an integer value from 0 to 999, both sampled uniformly."""
    index = deterministic_randint(
        size(organizations), seed, "organization", *id_cols
    ).cast("int")
    value = deterministic_randint(VALUE_BOUND, seed, "value", *id_cols)
    return df.withColumns(
        {"organization_id": get(organizations, index), "emission_value": value}
    )


def generate_load_events(runs: DataFrame, seed: Column | int = 0) -> DataFrame:
    """Deterministically generate the requested events and their payloads for each load run."""
    organization_ids = coalesce(
        "organization_ids", lit(list(DEFAULT_ORGANIZATIONS)).cast("array<long>")
    )
    seq, stop = col("seq"), col("stop")
    chunks = runs.select(
        "run_id",
        lit(seed).cast("long").alias("seed"),
        format_iso_millis("started_at").alias("stamp"),
        array_compact(organization_ids).alias("ids"),
        lit(0).cast("long").alias("seq"),
        _requested_messages().alias("stop"),
    ).filter((size("ids") > 0) & (stop > 0))
    for chunk_size in _CHUNK_SIZES:
        chunks = (
            chunks.withColumn("seq", explode(sequence(seq, stop - 1, lit(chunk_size))))
            .withColumn("stop", seq + least(stop - seq, lit(chunk_size)))
            .repartition(get_shuffle_partitions(runs.sparkSession), "run_id", "seq")
        )
    numbered = chunks.withColumn("seq", explode(sequence(seq, stop - 1)))
    events = with_random_reading(numbered, col("ids"), col("seed"), "run_id", "seq")
    return with_payload(events, col("stamp"), whole_values=True).select(
        "run_id", "seq", "organization_id", "emission_value", "payload"
    )


def _batch_counts(send_log: DataFrame) -> DataFrame:
    """Compute deduplicated success and failure counts and the latest finish time per run and batch.

    Each send sets one bit of a 64-bit word. This deduplicates like ``distinct``, but shuffles one
    row per word instead of one per send.
    """
    index_in_batch = pmod("seq", lit(SENDS_PER_BATCH)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), index_in_batch % 64)
    bitmaps = send_log.groupBy(
        "run_id",
        floor_div("seq", SENDS_PER_BATCH).alias("batch_no"),
        shiftright(index_in_batch, 6),
    ).agg(
        bit_or(when(col("ok"), mask).otherwise(0)).alias("successful"),
        bit_or(when(col("ok"), 0).otherwise(mask)).alias("failed"),
        F.max("finished_at").alias("end_time"),
    )
    return bitmaps.groupBy("run_id", "batch_no").agg(
        F.sum(bit_count("successful")).alias("successful"),
        F.sum(bit_count("failed")).alias("failed"),
        F.max("end_time").alias("end_time"),
    )


def _throughput() -> Column:
    return rate_per_second(
        col("successful"), epoch_micros("end_time") - epoch_micros("started_at")
    )


def summarize_deliveries(
    runs: DataFrame, send_log: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Summarize each run's successes, failures, start and end times, successes per second and distinct errors.

    Error messages containing ids or timestamps can be too numerous for one row. With ``page_size``, the sorted list
    is paginated by ``page_no``, and each page repeats the run's metrics. A run without errors has one page.
    """
    counts = (
        _batch_counts(send_log)
        .groupBy("run_id")
        .agg(
            F.sum("successful").alias("successful"),
            F.sum("failed").alias("failed"),
            F.max("end_time").alias("end_time"),
        )
    )
    run_metrics = runs.join(counts, "run_id", "left").fillna(
        0, ["successful", "failed"]
    )
    errors = (
        send_log.filter(~col("ok") & col("error_text").isNotNull())
        .select("run_id", "error_text")
        .distinct()
    )
    keys = ["run_id"]
    if page_size is not None:
        keys, errors = [*keys, "page_no"], stored(
            with_page_no(stored(errors), keys, ["error_text"], page_size)
        )
        pages = errors.select(*keys).union(runs.select("run_id", lit(0))).distinct()
        run_metrics = lookup_join(pages, run_metrics, ["run_id"], "inner", keys)
    error_lists = errors.groupBy(*keys).agg(
        sort_array(collect_list("error_text")).alias("errors")
    )
    return run_metrics.join(error_lists, keys, "left").select(
        *keys,
        _requested_messages().alias("total"),
        "successful",
        "failed",
        col("started_at").alias("start_time"),
        "end_time",
        _throughput().alias("throughput"),
        coalesce("errors", array().cast("array<string>")).alias("errors"),
        (col("successful") + col("failed") >= _requested_messages()).alias("complete"),
    )


def compute_delivery_progress(runs: DataFrame, send_log: DataFrame) -> DataFrame:
    """Compute each run's cumulative counts and successes per second after every batch."""
    batches = _batch_counts(send_log).toDF(
        "run_id", "batch_no", "successes", "failures", "finished_at"
    )
    running_totals = with_window_columns(
        batches,
        ["run_id"],
        ["batch_no"],
        successful=running_sum("successes"),
        failed=running_sum("failures"),
        end_time=running_max("finished_at"),
    )
    return lookup_join(
        running_totals, runs, ["run_id"], "inner", ["run_id", "batch_no"]
    ).select(
        "run_id",
        "batch_no",
        (col("successful") + col("failed")).alias("processed"),
        _requested_messages().alias("total"),
        "successful",
        "failed",
        _throughput().alias("throughput"),
    )


def summarize_delivery_errors(send_log: DataFrame) -> DataFrame:
    """Count failed sends and affected runs per error message, with its first and last occurrence times."""
    error_text = coalesce("error_text", lit("")).alias("error_text")
    failures = (
        send_log.filter(~col("ok"))
        .select("run_id", "seq", "finished_at", error_text)
        .distinct()
    )
    return failures.groupBy("error_text").agg(
        count("*").alias("failures"),
        count_distinct("run_id").alias("runs"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )


def find_delivery_outages(send_log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive failed sends per run, with their first and last times."""
    failures = (
        send_log.filter(~col("ok")).select("run_id", "seq", "finished_at").distinct()
    )
    numbered = with_window_columns(failures, ["run_id"], ["seq"], place=row_number())
    streaks = numbered.groupBy(
        "run_id", (col("seq") - col("place")).alias("stretch")
    ).agg(
        F.min("seq").alias("first_seq"),
        count("*").alias("failures"),
        F.min("finished_at").alias("first_at"),
        F.max("finished_at").alias("last_at"),
    )
    return streaks.filter(col("failures") >= min_failures).drop("stretch")
