"""Jobs that migrate, incrementally update, repair and export the totals table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carbontally.operators.constraints import (
    require_keyed_and_filled,
    require_same_rows,
)
from carbontally.operators.id_sets import (
    ID_BITMAPS,
    build_id_bitmaps,
    anti_join_bitmaps,
)
from carbontally.operators.joins import lookup_join
from carbontally.operators.messages import (
    REFUSED,
    apply_organization_allowlist,
    aggregate_monthly_totals,
    decode,
    without_valid_payloads,
)
from carbontally.operators.totals import (
    aggregate_by_month,
    filter_finite_readings,
    rank_months,
    monthly_totals,
    replace_months,
    with_upsert_outcomes,
)
from carbontally.schemas import (
    EMISSIONS,
    BOOLEAN,
    READING_KEY,
    STORED_TOTALS,
    TOPIC_MESSAGES,
    TOTALS_KEY,
    schema,
)
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import AppendTable, BatchId, require_uncommitted_batch
from carbontally.sources.scratch import stored, working_steps
from carbontally.sources.totals_table import TotalsTable
from carbontally.sources.versions import VersionedDirectory

_CATCH_UP = "catch_up"
# A journal row is either a delta, flagged if its key was already in the table, or a bitmap of the aggregated reading ids.
_CATCH_UP_SCHEMA = schema(
    schema(STORED_TOTALS, was_stored=BOOLEAN),
    **{field.name: field.dataType for field in ID_BITMAPS},
)


def migrate_totals(totals: DataFrame, table: TotalsTable) -> DataFrame:
    """Overwrite a partitioned table with ``totals`` and return the written rows.

    The write is committed only if all rows were written, keys are unique and no column contains nulls.
    """

    def validate(written_df: DataFrame) -> None:
        require_keyed_and_filled(written_df, TOTALS_KEY)
        require_same_rows(source_df, written_df)

    source_df = totals.select(*STORED_TOTALS.names)
    return table.sized_for(source_df).replace(
        source_df, check=validate, based_on=table.state()
    )


def catch_up(
    table: TotalsTable, readings: DataFrame, journal_path: str | SharedPath
) -> DataFrame:
    """Add unprocessed raw readings to the table and return all totals with their ``outcome``.

    Each run first writes its deltas to the journal, along with bitmaps of the processed reading ids, then applies
    them to the table exactly once. Late-arriving readings with a low id or an old timestamp are therefore still counted
    once, at a cost of about one journal bit per reading. The outcome is derived from the full journal, so resumed
    and repeated runs report the same result as an uninterrupted one. Only changed keys are written.
    """
    journal = AppendTable(table.spark, journal_path, _CATCH_UP_SCHEMA)
    is_delta = col("id_bucket").isNull()

    def apply_batch(batch_id: BatchId) -> None:
        table.add(journal.read_portions(batch_id).filter(is_delta), batch_id)

    last_batch_id = journal.last_portions().get(_CATCH_UP)
    batch_id = BatchId(_CATCH_UP, last_batch_id.number + 1 if last_batch_id else 0)
    require_uncommitted_batch([table], batch_id, journal.path)
    new_readings = filter_finite_readings(readings).select(*EMISSIONS.names)
    with working_steps():
        if not new_readings.inputFiles():
            # Materialize non-file sources, which may change between reads: deltas and ids must come from the same rows.
            new_readings = stored(new_readings)
        if last_batch_id:
            apply_batch(last_batch_id)
            new_readings = stored(
                anti_join_bitmaps(
                    new_readings,
                    "emission_id",
                    journal.read().filter(~is_delta).select(*ID_BITMAPS.names),
                )
            )
        if not new_readings.isEmpty():
            # Force a sort-merge join: sorted keys compress so well that Spark's size estimate would broadcast millions of them.
            existing_keys = (
                table.read()
                .select(*TOTALS_KEY, lit(True).alias("was_stored"))
                .hint("merge")
            )
            deltas = (
                monthly_totals(new_readings)
                .join(existing_keys, TOTALS_KEY, "left")
                .fillna(False, ["was_stored"])
            )
            journal.append(
                deltas.unionByName(
                    build_id_bitmaps(new_readings, "emission_id"),
                    allowMissingColumns=True,
                ),
                batch_id,
            )
            apply_batch(batch_id)
    return with_upsert_outcomes(table.read(), journal.read().filter(is_delta))


def repair(table: TotalsTable, emissions: DataFrame) -> DataFrame:
    """Atomically overwrite each month covered by the raw table with totals recomputed from its readings.

    If a consumer writes to the table concurrently, this raises without making any changes.
    """
    recomputed_totals = stored(monthly_totals(emissions))
    return table.replace(replace_months(table.read(), recomputed_totals))


def export_by_month(totals: DataFrame, target: str | SharedPath) -> DataFrame:
    """Export the totals so that file name order gives the latest month first, and return the written rows.

    The secondary sort on organization lets a large month span multiple files.
    """
    ranked_df = lookup_join(
        totals, stored(rank_months(totals)), ["month_key"], "inner", TOTALS_KEY
    )
    sorted_df = ranked_df.select(*STORED_TOTALS.names, "month_rank").orderBy(
        "month_rank", "organization_id"
    )
    return VersionedDirectory(totals.sparkSession, target).publish_rows(sorted_df)


def aggregate_registered_totals(
    messages: DataFrame, organizations: Sequence[int], target: str | SharedPath
) -> DataFrame:
    """Aggregate messages from allowlisted organizations, quarantine the rest, and return a monthly summary of both.

    Publishes a new version of ``target`` containing ``totals``, partitioned by organization, and ``refused``.
    """
    spark = messages.sparkSession
    decoded_df = stored(
        without_valid_payloads(
            apply_organization_allowlist(decode(messages), organizations)
        )
    )
    accepted_df = aggregate_monthly_totals(decoded_df).select(
        *STORED_TOTALS.names, "messages"
    )
    refused_df = decoded_df.filter(col("reason") == REFUSED).select(
        *TOPIC_MESSAGES.names, *READING_KEY
    )

    def write_outputs(staging_path: SharedPath) -> None:
        accepted_df.repartition("organization_id").write.partitionBy(
            "organization_id"
        ).parquet(str(staging_path / "totals"))
        refused_df.write.parquet(str(staging_path / "refused"))

    version_path = VersionedDirectory(spark, target).publish(write_outputs)
    accepted_totals = spark.read.schema(accepted_df.schema).parquet(
        str(version_path / "totals")
    )
    refused_totals = aggregate_by_month(
        spark.read.schema(refused_df.schema).parquet(str(version_path / "refused")),
        "appended_at",
        ["organization_id"],
        F.sum("emission_value").alias("total_emissions"),
        count("*").alias("messages"),
    )
    combined_totals = accepted_totals.withColumn(
        "destination", col("organization_id").cast("string")
    ).unionByName(refused_totals.withColumn("destination", lit(REFUSED)))
    return combined_totals.groupBy("destination", "month_key").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("organizations"),
        F.sum("total_emissions").alias("total_emissions"),
    )
