"""Command-line interface to run the service, read its totals, merge loads and run predefined queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, struct, to_json

from stakewatch.functions.clock import business_date_at
from stakewatch.functions.horizons import SINCE_WITHDRAWAL, Horizon
from stakewatch.jobs.incremental import IncrementalTotals
from stakewatch.jobs.publishing import export_stores
from stakewatch.jobs.restatement import restate_days
from stakewatch.jobs.retention import find_superseded_folders
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.models.breach_forecast import TRAINING_MONTHS
from stakewatch.operators.reads import look_up_totals
from stakewatch.operators.thresholds import MissingThresholdError
from stakewatch.plans.catalog import QUERIES
from stakewatch.schemas import BETS, SchemaMismatchError, require_schema
from stakewatch.session import build_session
from stakewatch.sinks.folders import Folder
from stakewatch.sources.feeds import read_message_stream
from stakewatch.sources.messages import (
    BET_TOPIC,
    CONFIG_TOPIC,
    STORE_MESSAGES,
    WITHDRAWAL_TOPIC,
)
from stakewatch.streaming.restore import RestoreError
from stakewatch.streaming.running import MissingCheckpointError, wait_for
from stakewatch.streaming.service import (
    ALL_JOBS,
    DEFAULT_JOBS,
    TOTALS_JOBS,
    RiskService,
)

_LOG = logging.getLogger("stakewatch")

type _Handler = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Creates a Spark session if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _LOG.setLevel(logging.INFO)
    with nullcontext(spark) if spark else build_session() as session:
        try:
            result_df = options.handler(session, options)
        except (
            MissingCheckpointError,
            MissingThresholdError,
            RestoreError,
            SchemaMismatchError,
        ) as error:
            _LOG.error("%s", error)
            return 1
        if result_df is not None:
            _emit_result(result_df, options)
    return 0


def _serve(spark: SparkSession, options: Namespace) -> None:
    """Keep totals and raise alerts from the three raw topics."""
    locations = {
        BET_TOPIC: options.bets,
        WITHDRAWAL_TOPIC: options.withdrawals,
        CONFIG_TOPIC: options.changes,
    }
    streams = {
        topic: read_message_stream(spark, uri, **dict(options.source_option))
        for topic, uri in locations.items()
    }
    service = RiskService(
        Folder(spark, options.warehouse), options.risk_config, options.as_of
    )
    if options.interval:
        wait_for(*service.start(streams, options.interval, options.jobs).values())
    else:
        service.catch_up(streams, options.jobs)


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a single service job on messages ingested by another process."""
    service = RiskService(
        Folder(spark, options.warehouse), options.risk_config, options.as_of
    )
    wait_for(service.start_job(options.name, options.interval))


def _lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the totals for one member or all members."""
    warehouse = Folder(spark, options.warehouse)
    if not options.batch:
        totals = RiskService(warehouse, as_of=options.as_of).totals(
            options.horizon, options.on
        )
    elif options.horizon == SINCE_WITHDRAWAL:
        totals = TotalsStore(warehouse).since_withdrawal.read()
    else:
        totals = TotalsStore(warehouse).read(
            Horizon(options.horizon, options.on or business_date_at())
        )
    return totals if options.member is None else look_up_totals(totals, options.member)


def _alerts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the service's lifetime, current-month and current-day alerts, newest first."""
    service = RiskService(Folder(spark, options.warehouse), as_of=options.as_of)
    return service.alerts(options.on, options.all_periods, options.raised_on).orderBy(
        desc("record_ts")
    )


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the warehouse's store_export with the idle service's current totals as keyed JSON messages."""
    warehouse = Folder(spark, options.warehouse)
    return export_stores(
        warehouse, RiskService(warehouse, as_of=options.as_of).all_totals()
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a new service's totals from another service's export, before its first start."""
    messages = spark.read.schema(STORE_MESSAGES).parquet(options.export)
    RiskService(Folder(spark, options.warehouse), as_of=options.as_of).restore(messages)


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile the idle service's totals against totals recomputed from its ingested messages."""
    return RiskService(Folder(spark, options.warehouse), as_of=options.as_of).audit(
        options.on
    )


def _merge_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a load of decoded bets into the lifetime totals, exactly once."""
    totals = IncrementalTotals(Folder(spark, options.warehouse))
    totals.merge(
        require_schema(spark.read.parquet(options.bets), BETS), options.load_id
    )
    return totals.after_load(options.load_id)


def _restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge late-arriving bets into published daily totals and list the changed rows."""
    late_bets = require_schema(spark.read.parquet(options.bets), BETS)
    return restate_days(
        Folder(spark, options.warehouse), late_bets, options.through, options.run_id
    )


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List obsolete warehouse folders without deleting them."""
    for path in find_superseded_folders(Folder(spark, options.warehouse)):
        print(path)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    query = QUERIES[options.query]
    return query(
        spark,
        options.archive,
        **{name: getattr(options, name) for name in _get_keyword_only_args(query)},
    )


def _emit_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
        return
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    lines = result_df.select(to_json(struct("*"), json_options)).take(options.show + 1)
    for (line,) in lines[: options.show]:
        print(line)
    if len(lines) > options.show:
        _LOG.warning("showing %d rows only; --output writes them all", options.show)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stakewatch",
        description="Wagering-risk totals, alerts and audits on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    output_args, as_of_args, period_args, service_args = _build_parent_parsers()

    def add_command(
        name: str, handler: _Handler, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds tables and checkpoints",
        )
        subparser.set_defaults(handler=handler)
        return subparser

    serve = add_command("serve", _serve, as_of_args, service_args)
    for topic in ("bets", "withdrawals", "changes"):
        serve.add_argument(
            f"--{topic}",
            required=True,
            help="a folder of Parquet files or kafka://servers/topic",
        )
    serve.add_argument(
        "--jobs",
        nargs="*",
        choices=ALL_JOBS,
        default=DEFAULT_JOBS,
        metavar="JOB",
        help="%(choices)s",
    )
    serve.add_argument(
        "--source-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's file or Kafka source, e.g. maxFilesPerTrigger=100",
    )

    add_command("job", _job, as_of_args, service_args).add_argument(
        "name", choices=ALL_JOBS
    )

    lookup = add_command("lookup", _lookup, as_of_args, period_args, output_args)
    lookup.add_argument("horizon", choices=TOTALS_JOBS)
    lookup.add_argument("--member", help="an exact username; by default every member")
    lookup.add_argument(
        "--batch",
        action="store_true",
        help="read the tables of the batch jobs, not the service's",
    )

    alerts = add_command("alerts", _alerts, as_of_args, period_args, output_args)
    alerts.add_argument(
        "--all-periods",
        action="store_true",
        help="include the alerts on every month and day",
    )
    alerts.add_argument(
        "--raised-on",
        type=date.fromisoformat,
        help="only for bets that arrived on this business day",
    )

    add_command("export", _export, as_of_args, output_args)
    add_command("restore", _restore, as_of_args).add_argument(
        "--export", required=True, help="the folder of an export"
    )
    add_command("audit", _audit, as_of_args, period_args, output_args)
    add_command("superseded", _superseded)

    merge_load = add_command("merge-load", _merge_load, output_args)
    merge_load.add_argument(
        "--bets", required=True, help="a Parquet table of decoded bets"
    )
    merge_load.add_argument(
        "--load-id",
        type=int,
        required=True,
        help="must be greater than that of the last load",
    )

    restate = add_command("restate", _restate, output_args)
    restate.add_argument(
        "--bets",
        required=True,
        help="a Parquet table of the decoded bets that came late",
    )
    restate.add_argument(
        "--through",
        type=date.fromisoformat,
        required=True,
        help="the last published day",
    )
    restate.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a run that is repeated changes nothing",
    )

    _add_query_subcommands(
        commands.add_parser("run", help="Run a ready-made query over an archive."),
        output_args,
    )
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    output_args, as_of_args, period_args, service_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="without --output, print N rows as JSON",
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the date the month and day jobs are pinned to",
    )
    period_args.add_argument(
        "--on",
        type=date.fromisoformat,
        help="use the month and day that hold this date",
    )
    service_args.add_argument(
        "--risk-config", required=True, help="the Parquet table of stored thresholds"
    )
    service_args.add_argument(
        "--interval",
        help='keep running, e.g. every "30 seconds"; by default catch up and exit',
    )
    return output_args, as_of_args, period_args, service_args


def _add_query_subcommands(
    run_parser: ArgumentParser, output_args: ArgumentParser
) -> None:
    """Add a subcommand for each query, with an option for each of its keyword-only arguments."""
    option_specs = {
        "warehouse": {
            "help": "the folder for the tables it stores; by default a new one in spark.checkpoint.dir"
        },
        "as_of": {
            "type": date.fromisoformat,
            "default": business_date_at(),
            "help": "a business date; default today",
        },
        "run_at": {
            "type": _parse_utc_time,
            "default": datetime.now(UTC),
            "help": "the time of the run; default now",
        },
        "cut": {
            "type": _parse_utc_time,
            "required": True,
            "help": "the UTC time at which history ends",
        },
        "months_back": {
            "type": int,
            "default": TRAINING_MONTHS,
            "help": "months to learn from; default %(default)s",
        },
    }
    subparsers = run_parser.add_subparsers(required=True, dest="query", metavar="QUERY")
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.replace("%", "%%"), description=doc, parents=[output_args]
        )
        subparser.add_argument(
            "--archive",
            required=True,
            help="the folder that holds each input as NAME.parquet",
        )
        for keyword in _get_keyword_only_args(query):
            subparser.add_argument(
                f"--{keyword.replace('_', '-')}", **option_specs[keyword]
            )
        subparser.set_defaults(handler=_run_query)


def _get_keyword_only_args(query: Callable[..., DataFrame]) -> list[str]:
    return inspect.getfullargspec(query).kwonlyargs


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
