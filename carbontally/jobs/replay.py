"""Reprocess quarantined messages once their organizations are admitted, without rereading the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from carbontally.operators.joins import flag_present
from carbontally.operators.messages import REFUSED, aggregate_monthly_totals, decode
from carbontally.schemas import STORED_TOTALS, TOPIC_MESSAGES, TOTALS_KEY
from carbontally.sources.database_tables import DatabaseTotals
from carbontally.sources.existing_tables import ExistingTotals
from carbontally.sources.portions import require_uncommitted_batch
from carbontally.sources.quarantine import Quarantine
from carbontally.sources.scratch import stored_and_measured, working_steps
from carbontally.sources.totals_table import TotalsTable
from carbontally.streaming.totals import CLOCKS


def _decode_valid_quarantined(quarantined: DataFrame) -> DataFrame:
    """Decode the valid messages that were quarantined because their organization was not admitted."""
    return decode(
        quarantined.filter(col("reason") == REFUSED).select(*TOPIC_MESSAGES.names)
    )


def replay(
    quarantine: Quarantine,
    allowlist: DataFrame,
    totals: TotalsTable | DatabaseTotals | ExistingTotals,
    clock: str = "appended",
) -> int:
    """Move refused messages whose ``organization_id`` is in ``allowlist`` to the totals, and return their count.

    ``clock`` selects the timestamp that determines the month, as it does in the consumer. Messages are first released
    from the quarantine as a numbered batch, which is then applied to the totals exactly once. A replay interrupted
    between those steps is completed by the next run, and repeating a replay is a no-op. The consumer may keep running.
    """
    snapshot = quarantine.holding()
    # Releases are applied in order, so make sure the previous one is committed, whichever job created it.
    for release_id in quarantine.releases()[: snapshot.next_release.number][-1:]:
        totals.add(quarantine.released(release_id), release_id)
    require_uncommitted_batch([totals], snapshot.next_release, quarantine.path)

    admitted_ids = allowlist.select("organization_id").distinct()
    is_admitted = col("admitted")
    refused = (
        _decode_valid_quarantined(snapshot.messages)
        .withColumn("booked_at", CLOCKS[clock]())
        .drop("has_time", "time_text")
    )
    flagged = flag_present(
        refused,
        admitted_ids,
        "organization_id",
        "admitted",
        ["partition_id", "message_offset"],
    )
    with working_steps():
        flagged = flagged.withColumn("payload", when(~is_admitted, col("payload")))
        flagged, metrics = stored_and_measured(flagged, leaving=count_if(is_admitted))
        if not metrics["leaving"]:
            return 0
        invalid = snapshot.messages.filter(col("reason") != REFUSED)
        still_refused = flagged.filter(~is_admitted).select(
            *TOPIC_MESSAGES.names, lit(REFUSED).alias("reason")
        )
        quarantine.release(
            snapshot,
            aggregate_monthly_totals(flagged.filter(is_admitted), "booked_at"),
            invalid.union(still_refused),
        )
    totals.add(quarantine.released(snapshot.next_release), snapshot.next_release)
    return metrics["leaving"]


def get_replay_outcomes(quarantine: Quarantine, totals: DataFrame) -> DataFrame:
    """Return the total, ``held_messages`` count and ``outcome`` for each organization and month.

    The outcome is ``replayed`` if any message was released from quarantine, ``direct`` if a total exists without
    any replayed messages, and ``held`` otherwise.
    """
    combined = (
        totals.select(*STORED_TOTALS.names)
        .unionByName(
            quarantine.released(*quarantine.releases()).select(
                *TOTALS_KEY, col("messages").alias("replayed")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            aggregate_monthly_totals(
                _decode_valid_quarantined(quarantine.read())
            ).select(*TOTALS_KEY, col("messages").alias("held")),
            allowMissingColumns=True,
        )
    )
    total = F.max("total_emissions")
    outcome = (
        when(count("replayed") > 0, "replayed")
        .when(total.isNotNull(), "direct")
        .otherwise("held")
    )
    return combined.groupBy(*TOTALS_KEY).agg(
        outcome.alias("outcome"),
        total.alias("total_emissions"),
        coalesce(F.sum("held"), lit(0)).alias("held_messages"),
    )
