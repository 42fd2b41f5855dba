"""Hourly data quality metrics for a stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    when,
    year,
)

from starloom.operators.cleaning import cast_to_schema
from starloom.operators.constraints import breaks
from starloom.operators.frames import all_not_null, any_of, sum_money, alias_columns
from starloom.parallel import background
from starloom.specs.model import Check, TableSpec
from starloom.storage.buckets import BucketedTable, day_bucket
from starloom.storage.runs import IngestLedger
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import StreamJob, interval

_DAYS_PER_BUCKET = 365


def hourly_quality_table_name(name: str) -> str:
    return f"quality/{name}"


def monitor_quality(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    rules: Sequence[Check],
    amount_column: str,
    late_after: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Track hourly counts of messages, invalid IDs, rule violations and late messages.

    Also sums ``amount_column`` per hour. Messages are grouped by the hour they were sent, however
    late they arrive. Each batch adds its metrics to the stored aggregates.
    """
    source = f"{table.name}_quality"
    conditions = {
        "messages": lit(True),
        "keyless_messages": ~all_not_null(table.required),
        "rule_breaks": any_of(map(breaks, rules)),
        "late_messages": col("received_at") > col("sent_at") + interval(late_after),
    }

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        counts = [F.sum(name).alias(name) for name in conditions]
        return df.groupBy("hour_start").agg(
            *counts, sum_money(amount_column).alias(amount_column)
        )

    def commit_batch(batch_df: DataFrame) -> None:
        draft = warehouse.current().draft()
        ledger = IngestLedger(draft, source)
        bucket = day_bucket("hour_start", _DAYS_PER_BUCKET)
        hourly_table = BucketedTable(
            draft, hourly_quality_table_name(table.name), bucket
        )
        with Scratch(warehouse.spark) as scratch, background(warehouse.spark) as submit:
            messages = ledger.unseen(batch_df, scratch)
            submit(ledger.record, messages)
            hourly_table.merge(aggregate_by_hour(messages), aggregate_by_hour)
        draft.commit()

    hour_start = _start_of_hour(coalesce("sent_at", "received_at"))
    indicators = {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    metric_columns = alias_columns(hour_start=hour_start, **indicators)
    metrics_df = cast_to_schema(stream_df, table).select(
        "message_id", amount_column, *metric_columns
    )
    return StreamJob(source, metrics_df, warehouse, commit_batch)


def _start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour using date parts, as ``date_trunc`` would use the session time zone."""
    parts = [extract(timestamp) for extract in (year, month, day, hour)]
    return make_timestamp_ntz(*parts, lit(0), lit(0))
