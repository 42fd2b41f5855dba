"""Test that cleanup removes only unreferenced data written by the current process."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.parallel import parallel_map
from starloom.plans.prepare import Load, prepare
from starloom.plans.publish import publish_table, publish_tables
from starloom.storage import cleanup
from starloom.storage.buckets import BucketedTable
from starloom.storage.cleanup import clean_up
from starloom.storage.scratch import materialize, scratch_scope
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.frames import failing
from tests.support.shop import SHOP, create_shop_tables


@pytest.fixture
def three_versions(spark, warehouse):
    publish_tables(warehouse, {"shared": spark.range(5), "t": spark.range(1)})
    draft = publish_table(warehouse, "t", spark.range(2)).draft()
    draft.replace("t", spark.range(3))
    BucketedTable(draft, "nested/buckets", col("id") % 2).write(spark.range(4))
    draft.commit().draft().replace("t", spark.range(9))
    return warehouse


def count_rows_by_table(version):
    return {name: version.read(name).count() for name in version.tables}


def test_removes_superseded_and_uncommitted_folders_and_preserves_retained_versions(
    three_versions,
):
    counts_before = [count_rows_by_table(three_versions.version(n)) for n in (2, 3)]
    unreferenced = clean_up(three_versions, keep_versions=2)
    assert [(entry.table_name, entry.removed) for entry in unreferenced] == [
        ("t", True)
    ] * 2
    assert all(
        entry.bytes > 0 and not Path(entry.path).exists() for entry in unreferenced
    )
    assert [
        count_rows_by_table(three_versions.version(n))
        for n in three_versions.readable_versions()
    ] == counts_before
    with pytest.raises(LookupError, match="retired"):
        three_versions.version(1)
    assert clean_up(three_versions, keep_versions=2) == []


def test_interrupted_cleanup_can_be_resumed(three_versions, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cleanup, "remove_if_written_here", lambda *_: 1 / 0)
        clean_up(three_versions, keep_versions=1)
    assert count_rows_by_table(three_versions.current()) == {
        "shared": 5,
        "t": 3,
        "nested/buckets": 4,
    }
    assert len(clean_up(three_versions, keep_versions=1)) == 3


def test_folders_from_other_runs_are_reported_but_not_removed(three_versions):
    other_run_folder = Path(three_versions.root, "t", f"000001-{'a' * 32}")
    unrelated_folder = Path(three_versions.root, "t", "notes")
    for folder in (other_run_folder, unrelated_folder):
        folder.mkdir()
    reported_paths = [
        entry.path
        for entry in clean_up(three_versions, keep_versions=1)
        if not entry.removed
    ]
    assert (
        reported_paths == [str(other_run_folder)]
        and other_run_folder.exists()
        and unrelated_folder.exists()
    )


def test_interrupted_load_can_be_resumed_after_cleanup(spark, warehouse):
    raw_tables = create_shop_tables(spark)
    Load(warehouse, SHOP, "monday").store({"buyers": raw_tables["buyers"]})
    assert clean_up(warehouse, keep_versions=1) == []
    resumed_version = prepare(
        {**raw_tables, "buyers": failing(raw_tables["buyers"])},
        warehouse,
        SHOP,
        "monday",
    )
    assert (
        clean_up(warehouse, keep_versions=1) == []
        and resumed_version.read("buyers").count() == 3
    )


def test_scratch_scope_removes_its_own_files_across_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = parallel_map(spark, materialize, [spark.range(1), spark.range(2)])
        scratch_files = [
            Path(df.inputFiles()[0].removeprefix("file://")) for df in scoped_dfs
        ]
        assert all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files) and unscoped_df.count() == 1


@parametrize_queries("version_cleanup")
def test_both_retained_star_versions_are_readable(answer):
    expected = answer.sql("""WITH stored (table_name, key_value, stays) AS (
               SELECT 'cust_dimen', cust_id, true FROM star_customers
               UNION ALL SELECT 'prod_dimen', prod_id, true FROM star_products
               UNION ALL SELECT 'orders_dimen', ord_id, true FROM extended_orders
               UNION ALL SELECT 'shipping_dimen', ship_id, true FROM extended_shipments
               UNION ALL SELECT 'market_fact', ord_id, coalesce(order_quantity > 0, true)
                         FROM (FROM star_lines UNION ALL BY NAME
                               FROM fact_verdicts WHERE verdict = 'appended')
               UNION ALL SELECT dimension, NULL, true FROM links
               UNION ALL SELECT 'market_fact', NULL, true)
           SELECT table_name, 2, count(key_value), count(key_value) FILTER (stays),
                  coalesce(sum(key_value), 0), coalesce(sum(key_value) FILTER (stays), 0), 0
           FROM stored GROUP BY table_name""")
    assert row_multiset(answer.table.drop_columns("freed_bytes")) == row_multiset(
        expected
    )
    assert {row["table_name"] for row in answer.rows if row["freed_bytes"]} == {
        "market_fact"
    }
