"""Test that batch I/O scales with batch size, for both sequential and random IDs."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starloom.operators.ordering import cluster
from starloom.plans import append
from starloom.plans.increment import load_batch
from starloom.plans.prepare import prepare
from starloom.storage import ranges
from starloom.storage.ranges import read_key_range, read_near
from starloom.storage.runs import RUNS_PER_TIER, IngestLedger, append_run, upsert_run
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Warehouse
from starloom.streaming.keyed import insert_verdicts, enforce_primary_key
from tests.support.answers import row_multiset
from tests.support.frames import failing, create_dataframe
from tests.support.scans import counting_scans, max_scan_count
from tests.support.shop import (
    BUYERS,
    SALES,
    SHOP,
    create_message_feed,
    create_bulk_shop_tables,
    create_shop_tables,
)

BATCHES, BATCH_ROWS = 10, 1000
IDS = {
    "rising": list(range(BATCHES * BATCH_ROWS)),
    "scattered": Random(1).sample(range(-(2**61), 2**61), BATCHES * BATCH_ROWS),
}


def count_written_rows_and_folders(warehouse, table_name):
    files = list(Path(warehouse.root, table_name).rglob("*.parquet"))
    row_count = sum(pq.read_metadata(file).num_rows for file in files)
    return row_count, len({file.parent for file in files})


@pytest.mark.parametrize("ids", IDS.values(), ids=IDS)
def test_ledger_write_amplification_is_at_most_2x_over_ten_batches(
    spark, warehouse, ids
):
    for start in range(0, len(ids), BATCH_ROWS):
        draft = warehouse.current().draft()
        ledger = IngestLedger(draft, "feed")
        redelivered_ids = ids[:start:97]
        batch_df = create_dataframe(
            spark,
            "message_id bigint",
            zip(ids[start : start + BATCH_ROWS] + redelivered_ids),
        )
        with Scratch(spark) as scratch:
            ledger.record(ledger.unseen(batch_df, scratch))
        version = draft.commit()
    assert row_multiset(version.read("ledger/feed")) == row_multiset(zip(ids))
    assert len(version.tables["ledger/feed"]["folders"]) < RUNS_PER_TIER
    row_count, folder_count = count_written_rows_and_folders(warehouse, "ledger/feed")
    assert row_count <= 2 * len(ids) and folder_count <= BATCHES + 1


def test_upsert_writes_only_batch_keys_and_supersedes_older_rows(spark, warehouse):
    expected = {}
    for batch_id, keys in enumerate(
        [range(50_000), *([0, n] for n in range(1, BATCHES))]
    ):
        draft = warehouse.current().draft()
        upsert_run(
            draft,
            "state",
            create_dataframe(spark, "k int, v int", [(k, batch_id) for k in keys]),
            "k",
        )
        expected |= dict.fromkeys(keys, batch_id)
        version = draft.commit()
    assert row_multiset(version.read("state")) == row_multiset(expected.items())
    assert count_written_rows_and_folders(warehouse, "state")[0] <= 50_000 + 4 * BATCHES


def test_sparse_key_lookup_skips_files_between_keys(spark, tmp_path, monkeypatch):
    draft = Warehouse(spark, str(tmp_path), rows_per_file=100).current().draft()
    append_run(draft, "t", cluster(spark.range(2000), ["id"]), ["id"])
    append_run(draft, "t", spark.range(5000, 5010, 1, 1), ["id"])
    lookup_keys_df = create_dataframe(
        spark, "id bigint", zip([-5, 3, 1999, 4000, None, 2**62])
    )
    assert len(read_near(draft, "t", lookup_keys_df).inputFiles()) == 2
    assert read_near(draft, "t", lookup_keys_df.limit(0)).collect() == []
    monkeypatch.setattr(ranges, "MAX_NAMED_FILES", 3)
    assert row_multiset(read_key_range(draft, "t", "id", 50, 999)) == row_multiset(
        zip(range(50, 1000))
    )


def test_append_reads_only_parent_files_with_referenced_keys(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=100)
    input_files = []
    prepare(create_bulk_shop_tables(spark, 1000), warehouse, SHOP, report=False)

    def spy_read_near(*args):
        df = read_near(*args)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(append, "read_near", spy_read_near)
    feed_df = create_message_feed(spark, "buyer string", {1: ("B-555",)})
    assert (
        append.append_messages(warehouse, SHOP, {"sales": feed_df})
        .read("sales")
        .count()
        == 1001
    )
    assert len(input_files) == 1


def test_existing_keys_are_read_only_for_first_batch(spark, warehouse):
    existing_keys_df = create_dataframe(spark, "buyer int", [[1]])
    for message_id, keys_df in ((1, existing_keys_df), (2, failing(existing_keys_df))):
        batch_df = create_message_feed(spark, "buyer string", {message_id: ("B-1",)})
        enforce_primary_key(batch_df, keys_df, warehouse, BUYERS).commit_batch(batch_df)
    verdicts_df = insert_verdicts(warehouse.current(), BUYERS)
    assert row_multiset(verdicts_df.select("verdict")) == {("key_exists",): 2}


def test_fact_batch_scans_parent_table_once(spark, warehouse, monkeypatch):
    before = prepare(create_shop_tables(spark), warehouse, SHOP, report=False)
    # Synthetic IDs: a duplicate pair, then null, empty, malformed, rejected and unknown.
    ids = ["B-1", "B-1", None, "", "B-x", "B-6", "B-77"]
    sales = {message_id: (buyer, "5") for message_id, buyer in enumerate(ids)}
    feed_df = create_message_feed(spark, "buyer string, amount string", sales)
    with counting_scans(monkeypatch) as scans:
        after = load_batch(warehouse, SHOP, {"sales": feed_df.union(feed_df)}, 1)
    added_df = after.read_added("sales", before).select("message_id", "buyer")
    quarantined_df = after.read("quarantine/sales").filter("message_id IS NOT NULL")
    reasons = ["null_id", "bad_id", "bad_id", "rejected_parent", "no_parent"]
    assert row_multiset(added_df) == row_multiset([(0, 1), (1, 1)])
    assert row_multiset(quarantined_df.select("buyer", "reason")) == row_multiset(
        zip(ids[2:], reasons)
    )
    assert max_scan_count(scans, before.read("buyers")) == 1
    assert max_scan_count(scans, before.read("quarantine/sales")) == 2


@pytest.mark.parametrize("rows", [{}, {1: ("B-1",)}])
def test_fact_batch_without_foreign_keys_needs_no_parent_tables(spark, warehouse, rows):
    sales_only_spec = replace(SHOP, tables=(replace(SALES, foreign_keys=()),))
    version = load_batch(
        warehouse,
        sales_only_spec,
        {"sales": create_message_feed(spark, "buyer string", rows)},
        1,
    )
    assert version.read("sales").count() == len(rows)
