"""Load, refresh and query an air-quality warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airstrata import analyst
from airstrata.errors import BadDataError
from airstrata.layers import history
from airstrata.plans import archive, load, medallion, standing
from airstrata.plans.refresh import refresh
from airstrata.plans.restate import apply_restatements
from airstrata.queries.catalog import QUERIES
from airstrata.session import get_cluster_session
from airstrata.sources import schemas
from airstrata.sources.periods import DEFAULT_GRAIN, Grain
from airstrata.sources.stage import Stage
from airstrata.sources.warehouse import Warehouse
from airstrata.streaming import ingest

_GRAINS = {"hour": Grain.HOUR, "day": Grain.DAY, "month": Grain.MONTH}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airstrata").setLevel(logging.INFO)
    try:
        options.command(get_cluster_session(), options)
    except BadDataError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    on_error = load.OnError(options.on_error)
    print(load.load_stage(warehouse, Stage(spark, options.stage), on_error))
    if on_error is load.OnError.ABORT_HOUR:
        load.write_load_runs(warehouse)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    stage = Stage(spark, options.stage)
    ingest.ingest_stage(warehouse, stage)
    ingest.ingest_missed_files(warehouse, stage)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    run_refresh = (
        medallion.full_refresh if options.full else medallion.incremental_refresh
    )
    print(
        run_refresh(
            _warehouse(spark, options),
            Stage(spark, options.stage),
            strict=options.strict,
        )
    )


def _keep_fresh(spark: SparkSession, options: argparse.Namespace) -> None:
    target_lags = dict.fromkeys(standing.TABLES_WITH_TARGET, options.target_lag)
    policy = standing.LagPolicy(options.every, target_lags)
    stage = Stage(spark, options.stage)
    standing.start(_warehouse(spark, options), stage, policy).awaitTermination()


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    versions = spark.read.schema(schemas.RESTATED_HOURS).parquet(options.rows)
    apply_restatements(_warehouse(spark, options), versions)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    periods = archive.archive_superseded(_warehouse(spark, options), options.retention)
    print(f"rewrote {len(periods)} periods of the raw table")


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    refresh(warehouse, ["aqi_history"])
    df = warehouse.aqi_history.read()
    _write_or_show(
        history.as_of(df, options.as_of) if options.as_of else df, options.output
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    stage = Stage(spark, options.stage) if options.stage else None
    analyst.attach(_warehouse(spark, options), stage)
    _write_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {"stage_dir": options.stage} if options.stage else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no --stage")
    _write_or_show(query(spark, options.data, **query_kwargs), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.grain:
        return Warehouse(spark, options.warehouse, _GRAINS[options.grain])
    return Warehouse.find(spark, options.warehouse) or Warehouse(
        spark, options.warehouse
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    base_args = argparse.ArgumentParser(add_help=False)
    base_args.add_argument(
        "--warehouse", required=True, help="root folder of the tables"
    )
    grain_help = f"span of one partition in a new warehouse (default: {DEFAULT_GRAIN.name.lower()})"
    base_args.add_argument("--grain", choices=_GRAINS, help=grain_help)
    stage_args = argparse.ArgumentParser(add_help=False, parents=[base_args])
    stage_args.add_argument(
        "--stage", required=True, help="folder that the feeds upload to"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result; else show its start"
    )

    parser = argparse.ArgumentParser("airstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: object, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_cmd = add_command(
        "load", _load, "append new staged files to the raw table", stage_args
    )
    modes = [mode.value for mode in load.OnError]
    load_cmd.add_argument(
        "--on-error", choices=modes, default=load.OnError.SKIP_FILE.value
    )

    add_command(
        "ingest",
        _ingest,
        "append new staged files through a resumable stream",
        stage_args,
    )

    refresh_cmd = add_command(
        "refresh", _refresh, "load, then update all derived tables", stage_args
    )
    refresh_cmd.add_argument(
        "--full", action="store_true", help="recompute every period"
    )
    refresh_cmd.add_argument(
        "--strict", action="store_true", help="fail on bad files and values"
    )

    keep_fresh_cmd = add_command(
        "keep-fresh", _keep_fresh, "load and refresh until stopped", stage_args
    )
    keep_fresh_cmd.add_argument(
        "--every", type=_parse_minutes, default=standing.LOAD_INTERVAL, metavar="MIN"
    )
    keep_fresh_cmd.add_argument(
        "--target-lag", type=_parse_minutes, default=standing.TARGET_LAG, metavar="MIN"
    )

    restate_cmd = add_command(
        "restate", _restate, "replace reading times in the gold tables", base_args
    )
    restate_cmd.add_argument(
        "rows", help="Parquet station hours with a restated_at column"
    )

    archive_cmd = add_command(
        "archive", _archive, "move superseded documents to the archive", base_args
    )
    archive_cmd.add_argument(
        "--retention", type=_parse_minutes, default=archive.RETENTION, metavar="MIN"
    )

    history_cmd = add_command(
        "history",
        _history,
        "show each AQI and when it was valid",
        base_args,
        output_args,
    )
    history_cmd.add_argument("--as-of", type=datetime.fromisoformat, metavar="TIME")

    sql_cmd = add_command(
        "sql",
        _sql,
        "run a statement over the warehouse's tables",
        base_args,
        output_args,
    )
    sql_cmd.add_argument("--stage", help="folder to offer as the view named stage")
    sql_cmd.add_argument("statement")

    query_cmd = add_command("query", _query, "run a named job or report", output_args)
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--data", required=True, help="a warehouse, or exported tables"
    )
    query_cmd.add_argument(
        "--stage", help="folder for the queries that look at staged files"
    )

    add_command("list", None, "name and describe all queries")
    return parser
