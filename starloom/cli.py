"""Prepare, change and inspect a star schema from the command line."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.errors import ConcurrentChange, DataRefused
from starloom.operators.constraints import audit
from starloom.plans.alter import add_constraints, drop_constraint
from starloom.plans.append import append_messages
from starloom.plans.archive import archive_rows
from starloom.plans.deliveries import prepare_deliveries
from starloom.plans.increment import load_batch
from starloom.plans.merge import merge_changes
from starloom.plans.prepare import (
    prepare_csv,
    prepare_folder,
    prepare_large_csv,
    prepare_workbooks,
)
from starloom.plans.publish import compact, recluster, update
from starloom.plans.replay import replay_quarantine
from starloom.queries.catalog import all_queries
from starloom.session import build_session
from starloom.sources.landing import landed_csv_files, landed_workbooks
from starloom.specs.model import SchemaSpec
from starloom.specs.retail import RETAIL
from starloom.storage.cleanup import clean_up
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Version, Warehouse


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its change was refused."""
    options = _build_parser().parse_args(arguments)
    if options.run is _queries:
        _queries(options)
        return 0
    try:
        with scratch_scope(build_session()):
            _output_result(options.run(options), options)
    except (DataRefused, ConcurrentChange) as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: Version | DataFrame | None, options: Namespace) -> None:
    if isinstance(result, Version):
        print(f"version {result.number}", *sorted(result.tables), sep="\n  ")
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)


def _prepare(options: Namespace) -> Version:
    """Load raw tables, CSV files or workbooks as a new version of a warehouse."""
    spark = build_session()
    load = (options.warehouse, options.spec, options.load_id, options.strict)
    if options.format == "csv":
        return prepare_csv(landed_csv_files(spark, options.input), *load)
    if options.format == "large-csv":
        return prepare_large_csv(spark, options.input, *load)
    if options.format == "xlsx":
        return prepare_workbooks(landed_workbooks(spark, options.input), *load)
    return prepare_folder(spark, options.input, *load)


def _deliveries(options: Namespace) -> Version:
    """Load each directory of CSV files as a delivery that passes or fails whole."""
    landed = landed_csv_files(build_session(), options.input)
    return prepare_deliveries(landed, _open_warehouse(options), options.spec)


def _append(options: Namespace) -> Version:
    """Append Parquet feeds of new rows, as one batch."""
    return append_messages(_open_warehouse(options), options.spec, _read_feeds(options))


def _batch(options: Namespace) -> Version:
    """Load one batch of all feeds, holding facts back until their parents have arrived."""
    return load_batch(
        _open_warehouse(options),
        options.spec,
        _read_feeds(options),
        int(options.number),
    )


def _update(options: Namespace) -> Version:
    """Set columns of a stored table to Spark SQL expressions, unless that breaks a constraint."""
    values = {column: expr(value) for column, value in options.set}
    return update(
        _open_warehouse(options), options.table, expr(options.where), **values
    )


def _constrain(options: Namespace) -> None:
    """Record those constraints of the schema that the stored rows keep, and refuse the others."""
    rulings = add_constraints(_open_warehouse(options), options.spec.constraints)
    refused = [
        f"{name}.{rule.name} ({rows})" for name, rule, rows, kept in rulings if not kept
    ]
    if refused:
        raise DataRefused(", ".join(refused))


def _lift(options: Namespace) -> Version:
    """Stop enforcing a recorded constraint."""
    return drop_constraint(_open_warehouse(options), options.table, options.constraint)


def _archive(options: Namespace) -> Version:
    """Archive the rows of a dimension that meet a Spark SQL condition, with their facts."""
    is_old = expr(options.condition)
    return archive_rows(
        _open_warehouse(options), options.spec, options.table, is_old, options.follower
    )


def _retire(options: Namespace) -> None:
    """Retire all but the newest versions, and list the folders that nothing needs any more."""
    for leftover in clean_up(_open_warehouse(options), options.keep):
        if not leftover.removed:
            print(leftover.bytes, leftover.path)


def _merge(options: Namespace) -> Version:
    """Merge a Parquet feed of upserts and deletes into a dimension."""
    feed = build_session().read.parquet(options.feed)
    return merge_changes(_open_warehouse(options), options.spec, options.table, feed)


def _replay(options: Namespace) -> Version:
    """Admit the quarantined facts whose parents have arrived since."""
    return replay_quarantine(_open_warehouse(options), options.spec, options.table)


def _recluster(options: Namespace) -> Version:
    """Restore a table's key order after appends."""
    return recluster(_open_warehouse(options), options.spec[options.table])


def _compact(options: Namespace) -> Version:
    """Merge the small files that appends leave in a quarantine or staging table."""
    return compact(_open_warehouse(options), options.table)


def _tables(options: Namespace) -> Version:
    """List the tables of the current version."""
    return _open_warehouse(options).current()


def _show(options: Namespace) -> DataFrame:
    """Show a stored table, such as quarantine/market_fact."""
    return _open_warehouse(options).current().read(options.table)


def _audit(options: Namespace) -> DataFrame:
    """Count the stored rows that violate each constraint."""
    return audit(
        _open_warehouse(options).current().read_all(options.spec.table_names),
        options.spec,
    )


def _query(options: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of retail extracts."""
    return all_queries()[options.name](build_session(), options.input)


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _read_feeds(options: Namespace) -> dict[str, DataFrame]:
    return {table: build_session().read.parquet(path) for table, path in options.feed}


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _spec_file(path: str) -> SchemaSpec:
    return SchemaSpec.from_dict(json.loads(Path(path).read_text()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--spec",
        type=_spec_file,
        default=RETAIL,
        help="a JSON schema in place of the retail star",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], object], *positionals: str
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name in positionals:
            own.add_argument(name)
        return own

    load = command(_prepare, "input", "warehouse")
    formats = ("parquet", "csv", "large-csv", "xlsx")
    load.add_argument("--format", choices=formats, default="parquet")
    load.add_argument(
        "--load-id", help="give the same id again to resume a stopped load"
    )
    load.add_argument(
        "--strict", action="store_true", help="refuse the load on any bad row"
    )
    command(_deliveries, "input", "warehouse")
    for writer in (
        command(_append, "warehouse"),
        command(_batch, "warehouse", "number"),
    ):
        writer.add_argument(
            "--feed", nargs=2, action="append", required=True, metavar=("TABLE", "PATH")
        )
    change = command(_update, "warehouse", "table")
    change.add_argument(
        "--set", nargs=2, action="append", required=True, metavar=("COLUMN", "SQL")
    )
    change.add_argument(
        "--where", default="true", help="the rows to change, in Spark SQL"
    )
    command(_constrain, "warehouse")
    command(_lift, "warehouse", "table", "constraint")
    command(_archive, "warehouse", "table", "condition").add_argument(
        "--follower",
        action="append",
        default=[],
        help="a dimension whose unused rows go along",
    )
    command(_retire, "warehouse").add_argument("--keep", type=int, required=True)
    command(_merge, "warehouse", "table", "feed")
    command(_replay, "warehouse", "table")
    command(_recluster, "warehouse", "table")
    command(_compact, "warehouse", "table")
    command(_tables, "warehouse")
    command(_queries)
    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("input")
    for reader in (
        query,
        command(_show, "warehouse", "table"),
        command(_audit, "warehouse"),
    ):
        reader.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        reader.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser
