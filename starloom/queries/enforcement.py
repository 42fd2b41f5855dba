"""Queries that add constraints to existing tables and enforce them on updates."""

from collections import defaultdict
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starloom.errors import ConstraintsBroken
from starloom.operators.frames import (
    create_local_dataframe,
    alias_columns,
    explode_rows,
    total,
    union_all,
)
from starloom.operators.star import Star
from starloom.parallel import parallel_map
from starloom.plans.alter import add_constraints
from starloom.plans.publish import publish_tables, update
from starloom.queries.inputs import stored_star, typed_tables
from starloom.specs.model import Check, ForeignKey, NotNull, PrimaryKey
from starloom.specs.retail import CUSTOMERS, FACTS, PRODUCTS, RETAIL
from starloom.storage.warehouse import Warehouse

REQUESTED_CONSTRAINTS = [
    *RETAIL.constraints,
    (FACTS.name, Check("ck_quantity", ("order_quantity",), "order_quantity > 0")),
    (PRODUCTS.name, Check("ck_price", ("list_price",), "list_price >= 0")),
]
_UPDATE_METRICS = (
    "matched_rows",
    "null_rows",
    "repeated_rows",
    "orphan_rows",
    "applied",
    "column_sum",
)


def constraint_add(spark: SparkSession, folder: str) -> DataFrame:
    """Try adding constraints before and after deleting invalid rows; report which were added."""
    warehouse = Warehouse.temporary(spark)
    names = RETAIL.table_names
    unvalidated_tables = publish_tables(
        warehouse, typed_tables(spark, folder)
    ).read_all(names)

    def try_add_constraints(attempt: int) -> list[tuple]:
        results = add_constraints(warehouse, REQUESTED_CONSTRAINTS)
        version = warehouse.current()
        row_counts = dict(
            zip(
                names,
                parallel_map(spark, lambda name: version.read(name).count(), names),
            )
        )
        return [
            (
                attempt,
                name,
                constraint.name,
                row_counts[name],
                violating_rows,
                (name, constraint) in version.spec.constraints,
            )
            for name, constraint, violating_rows, _ in results
        ]

    report_rows = try_add_constraints(1)
    star = Star(RETAIL, unvalidated_tables, enforced=False)
    dimensions = {name: star.dimension(name) for name in names if name != FACTS.name}
    publish_tables(warehouse, {**dimensions, FACTS.name: star.facts()})
    report_rows += try_add_constraints(2)
    # This write declares no constraints, but the recorded ones still reject the deleted rows.
    with suppress(ConstraintsBroken):
        publish_tables(warehouse, unvalidated_tables)
    schema = (
        "attempt int, table_name string, constraint_name string, "
        "row_count bigint, violating_rows bigint, recorded boolean"
    )
    return create_local_dataframe(spark, schema, report_rows)


def constrained_update(spark: SparkSession, folder: str) -> DataFrame:
    """Try six successive updates to the star schema; report each one's violations and outcome."""
    warehouse = stored_star(spark, folder).warehouse
    quantity = col("order_quantity")
    updates = [
        (CUSTOMERS.name, lit(True), "cust_id", 1),
        (FACTS.name, quantity == 0, "ship_id", None),
        (FACTS.name, quantity == 0, "order_quantity", None),
        (FACTS.name, col("sales_amount") < 0, "ord_id", -1),
        (PRODUCTS.name, col("prod_id") == 1, "prod_id", 0),
        (FACTS.name, quantity.isNull(), "cust_id", 1),
    ]
    # A rejected update leaves the table's folders unchanged, so several updates can share a scan.
    metrics_by_snapshot = defaultdict(list)

    def record_metrics(update_no: int, name: str, **metrics: Column) -> None:
        folders = tuple(warehouse.current().tables[name]["folders"])
        defaults = dict.fromkeys(_UPDATE_METRICS, lit(None))
        metrics_by_snapshot[name, folders].append(
            alias_columns(update_no=lit(update_no), **defaults | metrics)
        )

    for update_no, (name, condition, column, value) in enumerate(updates, start=1):
        record_metrics(update_no, name, matched_rows=count_if(condition))
        outcome = _try_update(warehouse, name, condition, column, value)
        record_metrics(update_no, name, column_sum=total(column), **outcome)
    version = warehouse.current()
    metrics_df = union_all(
        version.read_paths(*snapshot).agg(explode_rows(metrics_by_snapshot[snapshot]))
        for snapshot in metrics_by_snapshot
    )
    return metrics_df.groupBy("update_no").agg(
        *[F.max(name).alias(name) for name in _UPDATE_METRICS]
    )


def _try_update(
    warehouse: Warehouse, name: str, condition: Column, column: str, value: int | None
) -> dict[str, Column]:
    violations = []
    try:
        update(warehouse, name, condition, **{column: lit(value)})
    except ConstraintsBroken as error:
        violations = error.violations

    def count_violations(kind: str) -> Column:
        return lit(
            sum(v.violating_rows for v in violations if v.type_desc == kind)
        ).cast("long")

    return {
        "null_rows": count_violations(NotNull.kind),
        "repeated_rows": count_violations(PrimaryKey.kind),
        "orphan_rows": count_violations(ForeignKey.kind),
        "applied": lit(not violations),
    }
