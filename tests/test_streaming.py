"""Tests that streaming output is unaffected by micro-batch boundaries and crashes.

Feeds are split into files in their shuffled order, so duplicate and out-of-order messages arrive
in later batches. Each job is made to fail after it commits a batch to the warehouse but before
Spark records that batch in the checkpoint.
"""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.operators.star import Star
from starloom.plans.append import append_messages, message_verdicts
from starloom.plans.publish import publish_tables
from starloom.queries.inputs import feeds_for, published_dimension
from starloom.queries.sql import over_terms, statements
from starloom.sources.landing import CSV_FILES_SCHEMA
from starloom.sources.tables import feed_schema, stream_table
from starloom.specs.retail import (
    CUSTOMERS,
    DIMENSIONS,
    FACTS,
    LINE_RULES,
    ORDERS,
    RETAIL,
    SHIP_ID,
    SHIPMENTS,
)
from starloom.streaming.ingest import append_stream, ingest_csv_stream, ingest_summary
from starloom.streaming.keyed import (
    insert_verdicts,
    track_latest_state,
    enforce_primary_key,
)
from starloom.streaming.late_parents import (
    EXPIRED,
    HELD,
    KEYLESS_QUARANTINE,
    RELEASED,
    expire_pending,
    match_late_parents,
)
from starloom.streaming.quality import monitor_quality
from tests.support.answers import parametrize_queries, row_multiset, run_sql
from tests.support.frames import create_dataframe

BATCHES = 3


@pytest.fixture
def awkward(folders):
    return folders["awkward"]


@pytest.fixture
def in_batches(spark, awkward, tmp_path):
    def create_stream(name, schema):
        table = pq.read_table(awkward / f"{name}.parquet")
        source_dir = tmp_path / f"{name}.parquet"
        source_dir.mkdir()
        for batch_index in range(BATCHES):
            pq.write_table(
                table[batch_index::BATCHES], source_dir / f"{batch_index}.parquet"
            )
        return stream_table(spark, str(tmp_path), name, schema, files_per_batch=1)

    return create_stream


def crash_and_resume(job):
    def commit_and_crash(batch):
        job.commit_batch(batch)
        raise RuntimeError("broken off by the test")

    initial_version_number = job.warehouse.current().number
    with pytest.raises(StreamingQueryException, match="broken off by the test"):
        replace(job, commit_batch=commit_and_crash).catch_up()
    version = job.catch_up()
    assert version.number == initial_version_number + BATCHES + 1
    return version


def get_expected_rows(data_dir, query):
    return row_multiset(run_sql(data_dir, statements()[query]))


def count_distinct_messages(data_dir, feed_name):
    return len(pq.read_table(data_dir / f"{feed_name}.parquet")["message_id"].unique())


def test_latest_state(in_batches, warehouse, awkward):
    feed_df = in_batches("cust_feed", feed_schema(CUSTOMERS, changes=True))
    version = crash_and_resume(track_latest_state(feed_df, warehouse, CUSTOMERS))
    assert row_multiset(version.read("latest/cust_dimen")) == get_expected_rows(
        awkward, "stream_customer_upsert"
    )
    skipped_sql = "SELECT message_id FROM cust_feed EXCEPT SELECT message_id FROM customer_changes"
    quarantined_df = version.read("quarantine/cust_dimen_state").select("message_id")
    assert row_multiset(quarantined_df) == row_multiset(
        run_sql(awkward, over_terms(skipped_sql))
    )


def test_primary_key_enforcement(spark, in_batches, warehouse, awkward):
    feed_df = in_batches("orders_feed", feed_schema(ORDERS))
    existing_orders_df = published_dimension(spark, awkward, ORDERS)
    version = crash_and_resume(
        enforce_primary_key(feed_df, existing_orders_df, warehouse, ORDERS)
    )
    assert row_multiset(insert_verdicts(version, ORDERS)) == get_expected_rows(
        awkward, "stream_primary_key_watch"
    )


def test_hourly_quality_metrics(in_batches, warehouse, awkward):
    feed_df = in_batches("fact_feed", feed_schema(FACTS))
    version = crash_and_resume(
        monitor_quality(feed_df, warehouse, FACTS, LINE_RULES, "sales_amount")
    )
    assert row_multiset(version.read("quality/market_fact")) == get_expected_rows(
        awkward, "stream_quality_windows"
    )


def test_fact_append(spark, in_batches, warehouse, awkward):
    publish_tables(
        warehouse, {t.name: published_dimension(spark, awkward, t) for t in DIMENSIONS}
    )
    append_messages(warehouse, RETAIL, feeds_for(spark, awkward, ORDERS, SHIPMENTS))
    feed_df = in_batches("fact_feed", feed_schema(FACTS))
    version = crash_and_resume(append_stream(feed_df, warehouse, RETAIL, FACTS.name))
    appended_df = Star.stored(version, RETAIL).facts("order_date")
    assert row_multiset(appended_df) == get_expected_rows(awkward, "stream_fact_append")
    assert message_verdicts(version, FACTS.name).count() == count_distinct_messages(
        awkward, "fact_feed"
    )


@parametrize_queries("stream_csv_ingest", datasets=["awkward"])
def test_csv_ingest(in_batches, warehouse, answer):
    csv_files_df = in_batches("csv_files", CSV_FILES_SCHEMA)
    version = crash_and_resume(ingest_csv_stream(csv_files_df, warehouse, RETAIL))
    assert row_multiset(ingest_summary(version, RETAIL)) == row_multiset(answer.table)


def test_late_arriving_parents(in_batches, warehouse, awkward):
    facts_df = in_batches("fact_feed", feed_schema(FACTS))
    shipments_df = in_batches("shipping_feed", feed_schema(SHIPMENTS))
    crash_and_resume(match_late_parents(facts_df, shipments_df, warehouse, SHIP_ID))
    version = expire_pending(warehouse)
    columns = [
        "message_id",
        "parent_key",
        "parent_message_id",
        "outcome",
        "released_at",
    ]
    released, expired = (
        row_multiset(version.read(name)[columns]) for name in (RELEASED, EXPIRED)
    )
    assert released + expired == get_expected_rows(awkward, "stream_late_parent_match")
    assert {row[3] for row in released} == {"ready", "waited"}
    assert {row[3] for row in expired} == {"expired"}
    missing_key_count = version.read(KEYLESS_QUARANTINE).count()
    assert (released + expired).total() + missing_key_count == count_distinct_messages(
        awkward, "fact_feed"
    )


def test_fact_is_buffered_until_parent_arrives_or_timeout_expires(
    spark, warehouse, tmp_path
):
    schema = "message_id bigint, received_at timestamp_ntz, ship_id string"

    def write_messages(feed_name, hour_offset, *keys):
        rows = [
            (key, datetime(2025, 1, 1) + timedelta(hours=hour_offset), f"SHP_{key}")
            for key in keys
        ]
        create_dataframe(spark, schema, rows).write.parquet(
            str(tmp_path / f"{feed_name}.parquet"), "append"
        )

    def process_available():
        feeds = [
            stream_table(spark, str(tmp_path), name, schema)
            for name in ("lines", "parents")
        ]
        version = match_late_parents(*feeds, warehouse, SHIP_ID).catch_up()
        tables = version.read_all([HELD, RELEASED, EXPIRED])
        return {
            name: sorted(r.message_id for r in df.collect())
            for name, df in tables.items()
        }

    write_messages("lines", 0, 1, 2)
    (tmp_path / "parents.parquet").mkdir()
    assert process_available() == {HELD: [1, 2], RELEASED: [], EXPIRED: []}
    write_messages("parents", 48, 1)
    write_messages("lines", 49, 3)
    assert process_available() == {HELD: [3], RELEASED: [1], EXPIRED: [2]}


def test_stream_without_input_files_still_creates_output_tables(
    spark, warehouse, tmp_path
):
    (tmp_path / "feed.parquet").mkdir()
    feed_df = stream_table(spark, str(tmp_path), "feed", feed_schema(FACTS))
    version = monitor_quality(
        feed_df, warehouse, FACTS, LINE_RULES, "sales_amount"
    ).catch_up()
    assert version.read("quality/market_fact").count() == 0
