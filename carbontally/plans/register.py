"""Maintain and report on the organization register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.jobs import register as jobs
from carbontally.operators import names, register
from carbontally.sources.dataset import read_table, read_tables
from carbontally.sources.scratch import resolve_output_dir

READINGS_PER_PAGE = 100


def seed_organizations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert roster organizations that are missing from the register, leaving existing rows unchanged."""
    tables = read_tables(spark, data_dir, "organizations", "organization_roster")
    return jobs.seed(*tables, resolve_output_dir(spark, out, "register"))


def delete_organizations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply delete requests, rejecting those for organizations that still have raw readings."""
    tables = read_tables(
        spark,
        data_dir,
        "organization_changes",
        "organizations",
        "emissions",
        "stored_totals",
    )
    return jobs.delete(*tables, resolve_output_dir(spark, out, "register"))


def rekey_organizations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update ids in the register and cascade the change to the raw readings, but not to the totals."""
    tables = read_tables(
        spark, data_dir, "organization_changes", "organizations", "emissions"
    )
    return jobs.rekey(*tables, resolve_output_dir(spark, out, "register"))


def resolve_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rekeyed organization's final id, so that totals stored under old ids can be traced."""
    return register.final_ids(read_table(spark, data_dir, "organization_changes"))


def totals_under_final_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the stored totals to each organization's final id, since a rekey does not update them."""
    return register.totals_under_final_ids(
        *read_tables(spark, data_dir, "stored_totals", "organization_changes")
    )


def duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of likely duplicate organizations."""
    return names.find_duplicate_groups(read_table(spark, data_dir, "organizations"))


def emissions_with_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its organization's name and creation time."""
    return register.with_organization(
        *read_tables(spark, data_dir, "emissions", "organizations")
    )


def organization_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reporting activity for all organizations, including those with no readings."""
    return register.overview(
        *read_tables(spark, data_dir, "organizations", "emissions")
    )


def organization_documents(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Export one JSON document per organization and day, with nested readings."""
    tables = read_tables(spark, data_dir, "organizations", "emissions")
    return jobs.export_documents(
        *tables, resolve_output_dir(spark, out, "documents"), page_size
    )


def organization_document_pages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    page_size: int = READINGS_PER_PAGE,
) -> DataFrame:
    """Export paginated daily documents, so that document size stays bounded however skewed the readings are."""
    return organization_documents(spark, data_dir, out, page_size)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active organizations per month for each monthly sign-up cohort."""
    return register.cohort_activity(
        *read_tables(spark, data_dir, "organizations", "emissions")
    )
