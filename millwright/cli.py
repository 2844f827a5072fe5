"""The command line: load files, build the models, do both once or on every arrival, or ask a question."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millwright.ingestion.conform import LoadRules, NullPolicy
from millwright.ingestion.layout import DEFAULT_LAYOUT, LandingLayout
from millwright.ingestion.loader import Loader
from millwright.ingestion.reports import summarize_load_errors
from millwright.ingestion.restore import restore_staging
from millwright.ingestion.staging import STAGING_LAYER, StagingArea
from millwright.plans.build import build_from_passing_rows, build_models
from millwright.plans.kpi_tables import PROJECT_WITH_KPIS
from millwright.plans.project import STANDARD_PROJECT
from millwright.plans.recovery import Recovery
from millwright.plans.refresh import refresh
from millwright.plans.verification import check_warehouse
from millwright.registry import all_queries
from millwright.schema.declaration import TableSpec, read_declarations
from millwright.session import build_session, overridden
from millwright.sources.files import FileStore
from millwright.sources.scratch import materialize, temporary_results
from millwright.sources.tables import CATALOG_PREFIX
from millwright.sources.warehouse import (
    PREFIX_SETTING,
    ROOT_SETTING,
    RETAINED_VERSIONS,
    Warehouse,
)
from millwright.streaming.notifications import DEFAULT_COALESCING
from millwright.streaming.refresh import RefreshOnArrival
from millwright.streaming.replay import start


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a file was rejected or a check failed, so that a scheduler notices."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    return int(not options.run(options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.strip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if option_groups:
            added.add_argument(
                "--declarations",
                help="YAML or JSON file that declares further staging tables",
            )
        for add_options in option_groups:
            add_options(added)
        return added

    command(_check, _landing_options, _output_options)
    command(_load, _landing_options, _warehouse_options).add_argument(
        "--arrivals",
        help="Parquet table whose column 'name' lists the new files, so that no folder is listed",
    )
    command(_build, _warehouse_options, _build_options).add_argument(
        "--on-failure",
        choices=["skip", "warn", "quarantine"],
        default="skip",
        help="what a failed source check does: skip its models, only warn, or set the failing rows aside",
    )
    command(_refresh, _landing_options, _warehouse_options, _refresh_options)
    command(
        _watch, _landing_options, _warehouse_options, _refresh_options
    ).add_argument(
        "--seconds",
        type=int,
        default=DEFAULT_COALESCING.seconds,
        help="arrivals within this time share one refresh",
    )
    command(_recover, _landing_options, _warehouse_options)
    command(_restore, _landing_options, _warehouse_options).add_argument(
        "--until",
        type=datetime.fromisoformat,
        required=True,
        help="last archive time to restore, in UTC by default",
    )
    command(_test, _warehouse_options, _output_options)
    command(_stale, _warehouse_options)
    command(_query, _query_options, _output_options)
    command(_sql, _warehouse_options, _output_options).add_argument("statement")
    command(_list)
    return parser


def _landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="root of the landing store")
    parser.add_argument(
        "--domain",
        default=DEFAULT_LAYOUT.domain,
        help="folder between --incoming and the table",
    )
    parser.add_argument(
        "--incoming", default=DEFAULT_LAYOUT.incoming, help="folder in which files wait"
    )
    parser.add_argument(
        "--archive",
        default=DEFAULT_LAYOUT.archive,
        help="folder to which loaded files move",
    )
    parser.add_argument(
        "--store-uri",
        help="how the audit log names the store, if not by the URI of --landing",
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a format besides yyyy-MM-dd; repeatable",
    )
    parser.add_argument(
        "--relaxed", action="store_true", help="load nulls into required columns"
    )


def _warehouse_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse",
        required=required,
        help="folder under which the tables are stored",
    )
    parser.add_argument(
        "--namespace-prefix",
        default="",
        help="goes before staging, intermediate and marts",
    )


def _build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--with-kpis",
        dest="project",
        action="store_const",
        const=PROJECT_WITH_KPIS,
        default=STANDARD_PROJECT,
        help="also publish the headline indicators as tables",
    )


def _refresh_options(parser: argparse.ArgumentParser) -> None:
    _build_options(parser)
    parser.add_argument(
        "--keep-going",
        action="store_true",
        help="build despite bad files and failed checks",
    )


def _query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=all_queries(), metavar="name")
    parser.add_argument(
        "--data",
        help="folder with one <table>.parquet for each input table, to read instead",
    )
    _warehouse_options(parser, required=False)


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder to write the result to, instead of showing its first rows",
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse, options.namespace_prefix)


def _get_table_specs(options: argparse.Namespace) -> tuple[TableSpec, ...]:
    return DEFAULT_LAYOUT.with_tables(
        *read_declarations(options.declarations) if options.declarations else ()
    ).tables


def _create_layout(options: argparse.Namespace) -> LandingLayout:
    names = (options.incoming, options.archive, options.store_uri)
    return LandingLayout(
        options.domain,
        *(name and f"{name.rstrip('/')}/" for name in names),
        _get_table_specs(options),
    )


def _get_null_policy(options: argparse.Namespace) -> NullPolicy:
    return NullPolicy.RELAXED if options.relaxed else NullPolicy.STRICT


def _create_loader(options: argparse.Namespace) -> Loader:
    store = FileStore(_get_spark_session(), options.landing)
    return Loader(
        store,
        _create_warehouse(options),
        _create_layout(options),
        _get_null_policy(options),
        options.date_format,
    )


def _check(options: argparse.Namespace) -> bool:
    """Say what is wrong with the waiting files, without loading or moving any."""
    store = FileStore(_get_spark_session(), options.landing)
    layout = _create_layout(options)
    with temporary_results(store.spark):
        files = store.list(layout.table_folders.values())
        rules = LoadRules(_get_null_policy(options), tuple(options.date_format))
        problems = materialize(
            summarize_load_errors(files, layout, store.read, rules), "problems"
        )
        _output_result(problems, options)
        return problems.isEmpty()


def _load(options: argparse.Namespace) -> bool:
    """Load the waiting files into staging."""
    arrivals = (
        _get_spark_session().read.parquet(options.arrivals)
        if options.arrivals
        else None
    )
    return not _create_loader(options).run(arrivals=arrivals).files_failed


def _build(options: argparse.Namespace) -> bool:
    """Check staging and rebuild the models from it."""
    warehouse = _create_warehouse(options)
    tables = _get_table_specs(options)
    staged = StagingArea(warehouse, tables).read()
    project = options.project.with_sources(tables)
    if options.on_failure == "quarantine":
        return not build_from_passing_rows(warehouse, staged, project).failed_checks
    return not build_models(
        warehouse, staged, options.on_failure == "skip", project
    ).failed_checks


def _refresh(options: argparse.Namespace) -> bool:
    """Load, and then build."""
    report = refresh(
        _create_loader(options), options.keep_going, project=options.project
    )
    return not report.load.files_failed and not report.build.failed_checks


def _watch(options: argparse.Namespace) -> bool:
    """Refresh whenever files arrive, until stopped."""
    folder = f"{options.warehouse}/{options.namespace_prefix}watch"
    job = RefreshOnArrival(
        _create_loader(options), folder, options.keep_going, options.project
    )
    start(
        job.writer().trigger(processingTime=f"{options.seconds} seconds")
    ).awaitTermination()
    return True


def _recover(options: argparse.Namespace) -> bool:
    """Unblock the refresh: set rejected files and failing rows aside, and release the rows that pass by now."""
    for table, count in Recovery(_create_loader(options)).recover().items():
        print(f"{table}: {count} row(s) released")
    return True


def _restore(options: argparse.Namespace) -> bool:
    """Restore the staging tables from the archive, as they were at a point in time."""
    point = (
        options.until
        if options.until.tzinfo
        else options.until.replace(tzinfo=timezone.utc)
    )
    store = FileStore(_get_spark_session(), options.landing)
    rules = LoadRules(_get_null_policy(options), tuple(options.date_format))
    staging = restore_staging(
        store, _create_warehouse(options), point, _create_layout(options), rules
    )
    return staging.last_attempts().dropna(subset=["error_message"]).isEmpty()


def _test(options: argparse.Namespace) -> bool:
    """Test the stored staging tables and marts, without rebuilding any."""
    report = check_warehouse(
        _create_warehouse(options), sources=_get_table_specs(options)
    )
    _output_result(report.orderBy("passed", "table_name"), options)
    return report.filter("NOT passed").isEmpty()


def _stale(options: argparse.Namespace) -> bool:
    """Print the folders of the models' superseded versions, which earlier runs left and which can be removed."""
    for model in PROJECT_WITH_KPIS.models.values():
        for location in _create_warehouse(options).versions(model.layer, model.name)[
            :-RETAINED_VERSIONS
        ]:
            print(location)
    return True


def _query(options: argparse.Namespace) -> bool:
    """Run a named query on a warehouse's staging tables, or on a data folder."""
    if not options.data and not options.warehouse:
        raise SystemExit("millwright query: give --warehouse or --data")
    spark, source = _get_spark_session(), options.data
    if not source:
        source = CATALOG_PREFIX + _open_warehouse(options).namespace(STAGING_LAYER)
    with overridden(
        spark,
        {
            ROOT_SETTING: options.warehouse or "",
            PREFIX_SETTING: options.namespace_prefix,
        },
    ):
        _output_result(all_queries()[options.name](spark, source), options)
    return True


def _sql(options: argparse.Namespace) -> bool:
    """Run Spark SQL on the staging tables, the audit log and the models."""
    _output_result(_open_warehouse(options).spark.sql(options.statement), options)
    return True


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    """The warehouse with its stored tables in the catalog, which may be one that starts empty in every session."""
    warehouse = _create_warehouse(options)
    StagingArea(warehouse, _get_table_specs(options))
    for model in PROJECT_WITH_KPIS.models.values():
        warehouse.reopen(model.layer, model.name, model.table_description)
    return warehouse


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=100)


def _list(options: argparse.Namespace) -> bool:
    """Name the queries and say what each does."""
    for name, query in all_queries().items():
        print(f"{name:38} {inspect.getdoc(query).splitlines()[0]}")
    return True
