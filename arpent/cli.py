"""Command-line interface for running pipeline stages and named queries on a persistent warehouse."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession

from arpent.bronze import ingest as bronze
from arpent.bronze.audits import audit_text_manifests, verify_folders
from arpent.bronze.manifests import read_text_manifests
from arpent.bronze.trees import ingest_whole_files, read_folders, read_source_columns
from arpent.gold.tables import read_gold, read_gold_folders, write_gold
from arpent.operators.keysets import KeySet
from arpent.plans import requests, run
from arpent.plans.inputs import build_warehouse_source
from arpent.plans.reset import purge, reset, retired_folders
from arpent.registry import QUERIES
from arpent.scopes import (
    Selection,
    current_ingest_id,
    get_latest_versions,
    get_distinct_versions,
)
from arpent.serving import tables as serving
from arpent.session import build_session
from arpent.silver.tables import (
    compact_files,
    expire_versions,
    open_silver,
    write_silver,
)
from arpent.sources.downloads import read_downloads
from arpent.storage.scratch import materialise
from arpent.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_OPTIONS = {
    "--warehouse": {"help": "folder or URI under which the warehouse is kept"},
    "--database": {
        "default": "arpent",
        "help": "its name in the catalog (default: arpent)",
    },
    "--departments": {
        "default": "all",
        "help": 'codes such as "33 40 2A" (default: all)',
    },
    "--years": {"help": "2024, 2020-2025 or 2020,2022 (default: all)"},
    "--ingest-id": {"help": "a UTC stamp such as 2026-04-13T055847Z"},
    "--downloads": {
        "required": True,
        "help": "folder of *.csv.gz files, with a year in each path",
    },
    "--run-name": {
        "help": "record progress under this name, and skip what it has completed"
    },
    "--bronze": {
        "help": "use this tree of ingest=/year=/dep= folders, not the warehouse's own"
    },
    "--gold": {"help": "read this tree of year=/dep= folders, not the warehouse's own"},
    "--mode": {
        "choices": ["overwrite_partitions", "append"],
        "default": "overwrite_partitions",
    },
    "--accuracy": {
        "type": int,
        "help": "sketch quartiles to 1/ACCURACY in rank (default: exact)",
    },
    "--file-mib": {
        "type": int,
        "default": 128,
        "help": "size of merged files (default: 128)",
    },
    "--retire-departments": {"default": "", "help": 'codes such as "33 40 2A"'},
    "--retire-years": {"help": "2020, 2020-2021 or 2020,2022"},
    "--keep": {
        "type": int,
        "default": 2,
        "help": "versions to keep of each scope (default: 2)",
    },
    "--data": {"help": "folder that holds input tables as <name>.parquet"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 1000,
        "help": "rows to print otherwise (default: 1000)",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the list command",
    },
    "statement": {"help": "such as: SELECT * FROM view_year_current"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_SELECTION_OPTIONS = ("--departments", "--years", "--ingest-id")
_OUTPUT_OPTIONS = ("--output", "--show")


class CommandContext:
    """Parsed command arguments and the resources built from them. Spark starts lazily."""

    def __init__(self, args: Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        root = self.args.warehouse
        if root is None:
            raise ValueError("Say where the warehouse is kept with --warehouse.")
        root = root if ":/" in root else str(Path(root).absolute())
        return Warehouse(self.spark, root, self.args.database)

    @cached_property
    def selection(self) -> Selection:
        args = self.args
        return requests.parse_selection(
            self.spark, args.departments, args.years, args.ingest_id
        )

    @cached_property
    def departments(self) -> DataFrame:
        return requests.build_department_table(self.spark, self.selection.departments)

    @cached_property
    def downloads(self) -> DataFrame:
        ingest_id = self.args.ingest_id or current_ingest_id()
        return self.selection.restrict(
            read_downloads(self.spark, self.args.downloads, ingest_id)
        )


def _plan(call: CommandContext) -> DataFrame:
    """List the scopes that would be processed for the given downloads (dry run)."""
    return bronze.requested_folders(call.downloads, call.departments).orderBy(
        *bronze.FOLDER
    )


def _apply(call: CommandContext) -> DataFrame:
    """Run the full pipeline on the downloads and count serving rows per department and year."""
    run_name = call.args.run_name
    if run_name and not call.args.ingest_id:
        raise ValueError(
            "A run can only be resumed under the same --ingest-id, so give one."
        )
    return run.apply(
        call.warehouse, call.downloads, call.departments, run_name=run_name
    ).load_counts


def _ingest(call: CommandContext) -> DataFrame:
    """Ingest downloads into bronze, partitioned by department, and list the manifests."""
    if call.args.bronze:
        return ingest_whole_files(call.downloads, call.departments, call.args.bronze)
    return bronze.ingest(call.warehouse, call.downloads, call.departments)


def _columns(call: CommandContext) -> DataFrame:
    """Read a bronze tree with the union of all its source columns."""
    if call.args.bronze is None:
        raise ValueError("Name the tree with --bronze.")
    return read_source_columns(call.spark, call.args.bronze, selection=call.selection)


def _verify(call: CommandContext) -> DataFrame:
    """Verify bronze partitions against their manifests, or audit an external tree's manifests."""
    if call.args.bronze:
        return audit_text_manifests(read_text_manifests(call.spark, call.args.bronze))
    return verify_folders(call.warehouse)


def _silver(call: CommandContext) -> None:
    """Parse bronze records into typed columns and write them to the silver table."""
    if call.args.bronze:
        lines = read_folders(call.spark, call.args.bronze, call.selection)
    else:
        lines = bronze.stored_lines(call.warehouse)
    write_silver(
        call.warehouse, lines, call.departments, call.selection, call.args.mode
    )


def _gold(call: CommandContext) -> None:
    """Aggregate one ingest per scope (the latest by default) into the gold partitions."""
    silver = open_silver(call.warehouse)
    silver.recover()
    versions = KeySet(get_latest_versions(call.selection.restrict(silver.partitions())))
    write_gold(call.warehouse, silver.read(), versions, call.args.accuracy)


def _init(call: CommandContext) -> None:
    """Create the serving table if it does not exist, and define its views."""
    serving.set_up(call.warehouse)


def _load(call: CommandContext) -> None:
    """Load gold partitions into the serving table, replacing earlier loads of the same ingest."""
    gold_root = call.args.gold
    stored_gold = (
        read_gold_folders(call.spark, gold_root)
        if gold_root
        else read_gold(call.warehouse)
    )
    gold = call.selection.restrict(
        stored_gold.fillna({"ingest_id": call.args.ingest_id or ""})
    )
    serving.set_up(call.warehouse)
    serving.load(call.warehouse, gold, KeySet(get_distinct_versions(gold)))


def _undo(call: CommandContext) -> DataFrame:
    """Roll back an ingest from the serving table and report each scope's fallback version."""
    if call.args.ingest_id is None:
        raise ValueError("Name the load to take back with --ingest-id.")
    serving_rows = call.selection.restrict(call.warehouse.table(serving.MONTHLY).read())
    return serving.undo_load(
        call.warehouse, KeySet(get_distinct_versions(serving_rows))
    )


def _validate(call: CommandContext) -> DataFrame:
    """Count the serving rows per department and year."""
    return serving.load_counts(call.warehouse.table(serving.MONTHLY).read())


def _sql(call: CommandContext) -> DataFrame:
    """Run a SQL statement on the serving table and its views."""
    serving.set_up(call.warehouse)
    call.spark.catalog.setCurrentDatabase(call.warehouse.name)
    return call.spark.sql(call.args.statement)


def _expire(call: CommandContext) -> DataFrame:
    """Remove superseded versions from the silver table and retire their folders."""
    return expire_versions(call.warehouse, call.args.keep)


def _compact(call: CommandContext) -> DataFrame:
    """Compact small files in the silver table."""
    return compact_files(call.warehouse, call.args.file_mib << 20)


def _purge(call: CommandContext) -> None:
    """Remove departments or years from all layers and retire their folders."""
    departments = call.args.retire_departments.split()
    years = requests.parse_selection(
        call.spark, "all", call.args.retire_years, None
    ).years
    if not (departments or years):
        raise ValueError(
            "Name what to take out with --retire-departments or --retire-years."
        )
    purge(call.warehouse, departments, years or ())


def _reset(call: CommandContext) -> None:
    """Empty the warehouse: retire all its folders, and drop its views and tables."""
    reset(call.warehouse)


def _retired(call: CommandContext) -> None:
    """List retired folders, one per line. No table reads them, so they are safe to delete."""
    sys.stdout.write(
        "".join(f"{folder}\n" for folder in retired_folders(call.warehouse))
    )


def _query(call: CommandContext) -> DataFrame:
    """Run a named query against a warehouse, a folder of input tables, or both."""
    data = call.args.data
    if call.args.warehouse or data is None:
        data = build_warehouse_source(call.warehouse, others=data)
    query = QUERIES[call.args.name]
    if "report" not in inspect.signature(query).parameters:
        return query(call.spark, data)
    observation = Observation()
    result = materialise(query(call.spark, data, report=observation))
    if not result.isEmpty():
        log.info("Held-out errors: %s", observation.get)
    return result


def _list(_: CommandContext) -> None:
    """List the named queries."""
    sys.stdout.write(
        "".join(
            f"{name:30}{_get_docstring_summary(query)}\n"
            for name, query in QUERIES.items()
        )
    )


_COMMANDS = {
    "plan": (_plan, "--downloads", *_SELECTION_OPTIONS, *_OUTPUT_OPTIONS),
    "apply": (
        _apply,
        *_WAREHOUSE_OPTIONS,
        "--downloads",
        *_SELECTION_OPTIONS,
        "--run-name",
        *_OUTPUT_OPTIONS,
    ),
    "ingest": (
        _ingest,
        *_WAREHOUSE_OPTIONS,
        "--downloads",
        *_SELECTION_OPTIONS,
        "--bronze",
        *_OUTPUT_OPTIONS,
    ),
    "columns": (_columns, "--bronze", *_SELECTION_OPTIONS, *_OUTPUT_OPTIONS),
    "verify": (_verify, *_WAREHOUSE_OPTIONS, "--bronze", *_OUTPUT_OPTIONS),
    "silver": (_silver, *_WAREHOUSE_OPTIONS, *_SELECTION_OPTIONS, "--bronze", "--mode"),
    "gold": (_gold, *_WAREHOUSE_OPTIONS, *_SELECTION_OPTIONS, "--accuracy"),
    "init": (_init, *_WAREHOUSE_OPTIONS),
    "load": (_load, *_WAREHOUSE_OPTIONS, *_SELECTION_OPTIONS, "--gold"),
    "undo": (_undo, *_WAREHOUSE_OPTIONS, *_SELECTION_OPTIONS, *_OUTPUT_OPTIONS),
    "validate": (_validate, *_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS),
    "sql": (_sql, "statement", *_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS),
    "expire": (_expire, *_WAREHOUSE_OPTIONS, "--keep", *_OUTPUT_OPTIONS),
    "compact": (_compact, *_WAREHOUSE_OPTIONS, "--file-mib", *_OUTPUT_OPTIONS),
    "purge": (_purge, *_WAREHOUSE_OPTIONS, "--retire-departments", "--retire-years"),
    "reset": (_reset, *_WAREHOUSE_OPTIONS),
    "retired": (_retired, *_WAREHOUSE_OPTIONS),
    "query": (_query, "name", *_WAREHOUSE_OPTIONS, "--data", *_OUTPUT_OPTIONS),
    "list": (_list,),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = ArgumentParser(
        prog="arpent", description="A lakehouse of French property prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("arpent").setLevel(logging.INFO)
    try:
        result = args.action(CommandContext(args))
    except ValueError as error:
        print(f"arpent: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
