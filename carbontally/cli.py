"""The command line: ``python -m carbontally <command>``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from carbontally import schemas
from carbontally.jobs import flow, register
from carbontally.jobs.drain import TOTALS_GROUP, drain
from carbontally.jobs.ingest import Ingest
from carbontally.jobs.raw_table import extract_from_database
from carbontally.jobs.replay import replay
from carbontally.operators.load import DEFAULT_ORGANIZATIONS, SENDS_PER_BATCH
from carbontally.operators.offsets import collect_group_offsets
from carbontally.plans import (
    ingestion,
    learning,
    load,
    raw_table,
    readings,
    series,
    streams,
    topic,
    totals,
)
from carbontally.plans import register as register_plans
from carbontally.session import build_session
from carbontally.sources.database import Database
from carbontally.sources.database_tables import DatabaseRawTable, DatabaseTotals
from carbontally.sources.dataset import read_registry, register_views
from carbontally.sources.existing_tables import (
    ExistingRawTable,
    ExistingRegister,
    ExistingTotals,
    TableNames,
)
from carbontally.sources.portions import AppendTable
from carbontally.sources.quarantine import Quarantine
from carbontally.sources.raw_table import RawTable
from carbontally.sources.readers import (
    create_empty_df,
    read_files,
    stream_files,
    stream_rows,
)
from carbontally.sources.scratch import resolve_output_dir
from carbontally.sources.topics import PARTITIONS, FolderTopic, KafkaTopic
from carbontally.sources.totals_table import TotalsTable
from carbontally.streaming.batches import run_until_idle
from carbontally.streaming.ingest import start_ingest_stream, start_load_generator
from carbontally.streaming.topic import filter_pending_messages, print_messages, tap
from carbontally.streaming.totals import (
    CLOCKS,
    FLUSH_INTERVAL,
    keep_totals,
    rebuild_totals,
)

_TOPIC_HELP = "a topic folder, or kafka://host:port/name"
_REGISTER_HELP = "Parquet files, the target of the seed command, or a JDBC URL"
_TOTALS_HELP = "the totals table: a folder or a JDBC URL"


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made queries, by name."""
    modules = [
        ingestion,
        streams,
        totals,
        readings,
        series,
        register_plans,
        raw_table,
        topic,
        load,
        learning,
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _open_topic(spark: SparkSession, address: str) -> FolderTopic | KafkaTopic:
    parts = urlsplit(address)
    return (
        KafkaTopic(parts.netloc, parts.path.strip("/"))
        if parts.scheme == "kafka"
        else FolderTopic(spark, address)
    )


def _read_message_stream(
    spark: SparkSession, args: Namespace, positions: dict[int, int] | None = None
) -> DataFrame:
    if args.archive:
        return stream_files(
            spark, args.archive, schemas.TOPIC_MESSAGES, files_per_batch=args.batch_size
        )
    source = _open_topic(spark, args.topic)
    if isinstance(source, FolderTopic):
        return source.stream(args.batch_size)
    return (
        source.starting_at(positions, args.partitions) if positions else source
    ).stream(spark, args.batch_size)


def _read_bounded_message_stream(
    spark: SparkSession, args: Namespace, log: str
) -> DataFrame:
    """The source in batches of at most ``--flush-messages``."""
    if args.archive:
        return stream_rows(
            spark, args.archive, schemas.TOPIC_MESSAGES, args.flush_messages, log
        )
    source = _open_topic(spark, args.topic)
    if isinstance(source, FolderTopic):
        return source.stream_messages(args.flush_messages, log)
    return source.stream(spark, args.flush_messages)


def _resolve_database(address: str, args: Namespace) -> Database | None:
    """The database that an address names, or None if it is a path."""
    if not address.startswith("jdbc:"):
        return None
    return Database(
        address,
        (
            json.loads(Path(args.jdbc_properties).read_text())
            if args.jdbc_properties
            else {}
        ),
    )


def _read_organizations(spark: SparkSession, args: Namespace) -> DataFrame:
    database = _resolve_database(args.organizations, args)
    if database:
        return ExistingRegister(spark, database, args.register_table).read()
    return read_registry(spark, args.organizations)


def _open_totals_table(
    spark: SparkSession, address: str, args: Namespace
) -> TotalsTable | DatabaseTotals | ExistingTotals:
    database = _resolve_database(address, args)
    if not database:
        return TotalsTable(spark, address, buckets=getattr(args, "buckets", None))
    return (
        ExistingTotals(spark, database, args.totals_table)
        if args.totals_table
        else DatabaseTotals(spark, database)
    )


def _open_quarantine(spark: SparkSession, args: Namespace) -> Quarantine:
    return Quarantine(spark, args.quarantine or f"{args.state}/quarantine")


def _print_or_save(rows: DataFrame, args: Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=False)


def run_seed(spark: SparkSession, args: Namespace) -> None:
    """Insert the roster's organizations that the register lacks."""
    if args.roster:
        roster = read_files(spark, args.roster, schemas.ORGANIZATION_ROSTER)
    else:
        roster = register.starter_roster(spark)
    if database := _resolve_database(args.target, args):
        table = ExistingRegister(spark, database, args.register_table)
        inserted = register.seed_database(
            table, roster, resolve_output_dir(spark, args.quarantine, "roster")
        )
    else:
        existing = (
            _read_organizations(spark, args)
            if args.organizations
            else create_empty_df(spark, schemas.ORGANIZATIONS)
        )
        inserted = (
            register.seed(existing, roster, args.target).filter("inserted").count()
        )
    print(f"inserted {inserted} organizations")


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate submissions, publish the accepted ones and append them to the raw table."""
    database = _resolve_database(args.raw, args)
    if database and args.raw_table:
        raw = ExistingRawTable(spark, database, args.raw_table)
    else:
        raw = (
            DatabaseRawTable(spark, database) if database else RawTable(spark, args.raw)
        )
    if args.history and isinstance(raw, ExistingRawTable):
        raise SystemExit(
            "--history fills a new raw table and cannot be used with --raw-table"
        )
    if args.history:
        raw.start_from(read_files(spark, args.history, schemas.EMISSIONS))
    ingest = Ingest(spark, args.state, _open_topic(spark, args.topic), raw)
    if args.stream or args.interval:
        submissions = stream_files(
            spark, args.submissions, schemas.SUBMISSIONS, args.format, args.batch_size
        )
        query = start_ingest_stream(
            submissions,
            lambda: _read_organizations(spark, args),
            ingest,
            args.state,
            args.interval,
        )
        query.awaitTermination()
    else:
        ingest.run(
            read_files(spark, args.submissions, schemas.SUBMISSIONS, args.format),
            _read_organizations(spark, args),
        )
    ingest.journal.read().groupBy("status", "reason").count().orderBy(
        "status", "reason"
    ).show()


def run_consume(spark: SparkSession, args: Namespace) -> None:
    """Keep the monthly totals current from the topic."""
    table = _open_totals_table(spark, args.target, args)
    if args.start_from and isinstance(table, ExistingTotals):
        raise SystemExit(
            "--start-from fills a new totals table and cannot be used with --totals-table"
        )
    if args.start_from:
        table.start_from(read_files(spark, args.start_from, schemas.STORED_TOTALS))
    name = args.writer or table.consumer
    quarantine = _open_quarantine(spark, args)
    options = {
        "clock": args.clock,
        "admitted": args.admit,
        "strict": args.strict,
        "partitions": args.partitions,
    }
    if args.flush_messages:
        messages = _read_bounded_message_stream(
            spark, args, f"{args.state}/{name}-files"
        )
        interval = args.interval or FLUSH_INTERVAL
    else:
        messages = _read_message_stream(spark, args)
        interval = args.interval
    query = keep_totals(
        messages, table, quarantine, args.state, name=name, interval=interval, **options
    )
    if args.flush_messages and not args.interval:
        run_until_idle(query)
    else:
        query.awaitTermination()


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Book the quarantined messages of organizations that have been admitted since."""
    quarantine = Quarantine(spark, args.quarantine, args.writer)
    booked = replay(
        quarantine,
        _read_organizations(spark, args),
        _open_totals_table(spark, args.target, args),
        args.clock,
    )
    print(f"booked {booked} messages")


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw table out of a database that stays in use, up to its highest id at the start."""
    database = _resolve_database(args.source, args)
    if not database:
        raise SystemExit("--source must be a JDBC URL")
    print(
        f"copied {extract_from_database(spark, database, args.target, args.table, args.only_new).count()} rows"
    )


def run_drain(spark: SparkSession, args: Namespace) -> None:
    """Add a topic folder's messages to the totals from a group's saved positions on, and save the new positions."""
    commits = AppendTable(spark, args.commits, schemas.CONSUMER_COMMITS)
    quarantine = Quarantine(spark, args.quarantine)
    drain(
        FolderTopic(spark, args.topic),
        _open_totals_table(spark, args.target, args),
        quarantine,
        commits,
        args.group,
    )


def run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the totals with those of a replay of the whole topic."""
    table = TotalsTable(spark, args.target, buckets=args.buckets)
    rebuild_totals(
        _read_message_stream(spark, args),
        table,
        _open_quarantine(spark, args),
        args.state,
        args.clock,
    )


def run_totals(spark: SparkSession, args: Namespace) -> None:
    """Show a totals table, newest month first."""
    table = _open_totals_table(spark, args.table, args)
    if args.organization is None:
        rows = table.read()
    elif isinstance(table, TotalsTable):
        rows = table.read_organization(args.organization)
    else:
        rows = table.read().filter(col("organization_id") == args.organization)
    rows = rows.select(*schemas.STORED_TOTALS.names).filter(
        col("month_key") >= args.first_month
    )
    if args.organizations:
        rows = rows.join(
            _read_organizations(spark, args).drop("created_at"),
            "organization_id",
            "left",
        )
    _print_or_save(rows.orderBy(desc("month_key"), "organization_id"), args)


def run_tap(spark: SparkSession, args: Namespace) -> None:
    """Follow the topic as an independent consumer, and log or print every message."""
    columns = schemas.CONSUMER_COMMITS
    commits = (
        read_files(spark, args.commits, columns)
        if args.commits
        else create_empty_df(spark, columns)
    )
    messages = _read_message_stream(
        spark, args, collect_group_offsets(commits, args.group)
    )
    if not args.log:
        pending = filter_pending_messages(messages, commits, args.state, args.group)
        print_messages(pending, args.state, args.interval).awaitTermination()
        return
    log = AppendTable(spark, args.log, schemas.TOPIC_MESSAGES)
    tap(
        messages, commits, log, args.state, args.group, args.interval
    ).awaitTermination()
    print(f"{log.read(args.group).count()} messages have passed")


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Publish random readings to the topic until stopped."""
    target = _open_topic(spark, args.topic)
    start_load_generator(
        spark, target, args.state, args.interval, args.batch_size, args.ids
    ).awaitTermination()


def run_flow(spark: SparkSession, args: Namespace) -> None:
    """Go from submissions through topic and totals to the monthly report."""
    submissions = read_files(spark, args.submissions, schemas.SUBMISSIONS, args.format)
    report = flow.submissions_to_report(
        submissions, _read_organizations(spark, args), args.out
    )
    _print_or_save(report.orderBy("row_no"), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _print_or_save(
        get_named_queries()[args.name](spark, args.data, **dict(args.set)), args
    )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables of a data folder; double quotes enclose names."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    register_views(session, args.data)
    _print_or_save(session.sql(args.statement), args)


def _setting(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON or else plain text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_output(command: ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")
    command.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )


def _add_submissions(command: ArgumentParser) -> None:
    command.add_argument(
        "--submissions",
        required=True,
        help="landed files of submission_id, received_at and body",
    )
    command.add_argument("--format", choices=["parquet", "json"], default="parquet")
    command.add_argument("--organizations", required=True, help=_REGISTER_HELP)


def _add_state(command: ArgumentParser, can_keep_running: bool = True) -> None:
    command.add_argument(
        "--state", required=True, help="where the job keeps its position"
    )
    command.add_argument(
        "--batch-size", type=int, help="files, or Kafka messages, per micro-batch"
    )
    if can_keep_running:
        command.add_argument(
            "--interval",
            help="keep running with this time between batches, such as '10 seconds'",
        )


def _add_source(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help=_TOPIC_HELP)
    source.add_argument(
        "--archive", help="Parquet files of retained messages with partition and offset"
    )


def _add_totals_args(
    command: ArgumentParser, target_help: str, clocks: Sequence[str]
) -> None:
    command.add_argument("--target", required=True, help=target_help)
    command.add_argument("--buckets", type=int, help="partitions of a new totals table")
    command.add_argument(
        "--quarantine", help="where invalid messages go; by default below --state"
    )
    command.add_argument(
        "--clock", choices=clocks, default="appended", help="which time picks the month"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="carbontally", description="Ingest, total and audit emission readings."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--jdbc-properties",
        help="a JSON file of connection properties, such as user and password",
    )
    existing = parser.add_argument_group(
        "tables that a database already has",
        "Each is given as NAME or NAME(COLUMN,...). Without columns, an application's usual ones are taken.",
    )
    for kind, columns in [
        ("register", "id, name, created"),
        ("raw", "id, organization, time, value"),
        ("totals", "organization, month, total"),
    ]:
        existing.add_argument(
            f"--{kind}-table",
            type=TableNames.parse,
            metavar="TABLE",
            help=f"columns: {columns}",
        )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: Callable[[ArgumentParser], None], **options
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("run_"), help=run.__doc__, **options
        )
        added.set_defaults(run=run)
        for add_arguments in shared:
            add_arguments(added)
        return added

    seed = command(run_seed)
    seed.add_argument(
        "--target",
        required=True,
        help="where versions of the register are published, or a JDBC URL",
    )
    seed.add_argument(
        "--quarantine", help="with a database, where roster rows with a null go"
    )
    seed.add_argument(
        "--organizations", help="the register to start from; by default an empty one"
    )
    seed.add_argument(
        "--roster",
        help="Parquet files of ids and names; by default three starter organizations",
    )

    ingest = command(run_ingest, _add_submissions, _add_state)
    ingest.add_argument("--topic", required=True, help=_TOPIC_HELP)
    ingest.add_argument(
        "--raw", required=True, help="the raw table: a folder or a JDBC URL"
    )
    ingest.add_argument(
        "--history", help="existing readings to start the raw table with"
    )
    ingest.add_argument(
        "--stream",
        action="store_true",
        help="read only files that are new since the last run",
    )

    consume = command(run_consume, _add_source, _add_state)
    _add_totals_args(consume, _TOTALS_HELP, list(CLOCKS))
    consume.add_argument("--start-from", help="stored totals to start a new table with")
    consume.add_argument(
        "--admit",
        type=int,
        nargs="+",
        help="quarantine the messages of all other organizations",
    )
    consume.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )
    consume.add_argument(
        "--flush-messages",
        type=int,
        help="commit after at most this many messages, even mid-file",
    )
    consume.add_argument(
        "--writer", help="this consumer's name, if several share a database table"
    )
    consume.add_argument(
        "--partitions",
        help="its share of the topic: a list such as 0,2, or 1/2 for 1 modulo 2",
    )

    release = command(run_replay)
    release.add_argument(
        "--quarantine", required=True, help="the consumer's quarantine"
    )
    release.add_argument(
        "--organizations", required=True, help=f"those to admit: {_REGISTER_HELP}"
    )
    release.add_argument("--target", required=True, help=_TOTALS_HELP)
    release.add_argument(
        "--clock",
        choices=list(CLOCKS),
        default="appended",
        help="which time picks the month",
    )
    release.add_argument(
        "--writer",
        default="replay",
        help="a name of its own for each quarantine of one table",
    )

    extract = command(run_extract)
    extract.add_argument("--source", required=True, help="a JDBC URL")
    extract.add_argument("--table", default="emissions")
    extract.add_argument(
        "--target", required=True, help="where versions of the copy are published"
    )
    extract.add_argument(
        "--only-new",
        action="store_true",
        help="copy only the rows above the last version's",
    )

    positioned = command(run_drain)
    positioned.add_argument("--topic", required=True, help="a topic folder")
    positioned.add_argument("--target", required=True, help=_TOTALS_HELP)
    positioned.add_argument(
        "--commits", required=True, help="the table of saved positions"
    )
    positioned.add_argument(
        "--quarantine", required=True, help="where invalid messages go"
    )
    positioned.add_argument("--group", default=TOTALS_GROUP)

    rebuild = command(
        run_rebuild,
        _add_source,
        epilog="Stop the consumer first, and give this its --state.",
    )
    _add_state(rebuild, can_keep_running=False)
    _add_totals_args(rebuild, "the totals table's folder", ["appended", "event"])

    show = command(run_totals, _add_output)
    show.add_argument("table", help=_TOTALS_HELP)
    show.add_argument("--organizations", help=f"to show names: {_REGISTER_HELP}")
    show.add_argument("--organization", type=int)
    show.add_argument("--first-month", default="", help="YYYY-MM")

    follow = command(run_tap, _add_source, _add_state)
    follow.add_argument(
        "--log", help="the table to log to; without it messages are printed"
    )
    follow.add_argument("--commits", help="saved offsets to start from")
    follow.add_argument("--group", default="tap")
    follow.add_argument(
        "--partitions", type=int, default=PARTITIONS, help="how many a Kafka topic has"
    )

    traffic = command(run_load)
    traffic.add_argument("--topic", required=True, help=_TOPIC_HELP)
    traffic.add_argument(
        "--state", required=True, help="where the job keeps its position"
    )
    traffic.add_argument(
        "--interval", default="1 second", help="the time between batches"
    )
    traffic.add_argument(
        "--batch-size", type=int, default=SENDS_PER_BATCH, help="messages per batch"
    )
    traffic.add_argument(
        "--ids",
        type=int,
        nargs="+",
        default=DEFAULT_ORGANIZATIONS,
        help="organizations to draw from",
    )

    whole_flow = command(run_flow, _add_submissions, _add_output)
    whole_flow.add_argument(
        "--out", required=True, help="receives all tables of the flow"
    )

    listing = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_named_queries().items()
    )
    query = command(
        run_query,
        _add_output,
        epilog=listing,
        formatter_class=RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=list(get_named_queries()), metavar="name")
    query.add_argument("--data", required=True, help="a folder of <table>.parquet")
    query.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )

    sql = command(run_sql, _add_output)
    sql.add_argument("statement")
    sql.add_argument("--data", required=True, help="a folder of <table>.parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carbontally").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
