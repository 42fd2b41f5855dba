"""Tests for warehouse versioning, bucketed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from starloom.errors import ConcurrentChange
from starloom.plans.publish import compact, publish_table, rewrite
from starloom.storage.buckets import BucketedTable
from starloom.storage.scratch import Scratch, materialize, new_folder
from tests.support.answers import row_multiset
from tests.support.frames import failing, create_dataframe


def test_draft_is_visible_to_readers_only_after_commit(spark, warehouse):
    draft = (
        warehouse.current()
        .draft()
        .replace_all({"a": spark.range(2), "b": spark.range(3)})
    )
    assert draft.read("b").count() == 3
    assert warehouse.current().tables == {}
    draft.commit()
    assert set(warehouse.current().tables) == {"a", "b"}


def test_failed_rewrite_leaves_table_unchanged_and_old_versions_readable(
    spark, warehouse
):
    publish_table(warehouse, "a", spark.range(2))
    rewrite(warehouse, "a", lambda df: df.withColumn("id", df.id + 10))
    with pytest.raises(Exception, match="broken off"):
        rewrite(warehouse, "a", failing)
    assert row_multiset(warehouse.current().read("a")) == row_multiset([[10], [11]])
    assert row_multiset(warehouse.version(1).read("a")) == row_multiset([[0], [1]])


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    first_draft = warehouse.current().draft()
    second_draft = warehouse.current().draft()
    first_draft.replace("a", spark.range(1))
    first_draft.commit()
    with pytest.raises(ConcurrentChange):
        second_draft.commit()
    assert "a" in warehouse.current()


def test_current_returns_latest_version_after_many_commits(warehouse):
    for i in range(12):
        assert warehouse.current().draft().commit().number == i + 1
    assert warehouse.current().number == 12


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    base_version = publish_table(warehouse, "a", spark.range(1))
    draft = base_version.draft()
    draft.append("a", create_dataframe(spark, "extra string, id bigint", [("x", 1)]))
    assert row_multiset(draft.read("a")) == row_multiset([(0, None), (1, "x")])
    assert row_multiset(draft.read_added("a", base_version)) == row_multiset([(1, "x")])
    with pytest.raises(TypeError):
        draft.append("a", create_dataframe(spark, "id string", [["1"]]))


def test_merge_rewrites_only_affected_buckets(spark, warehouse):
    draft = warehouse.current().draft()
    table = BucketedTable(draft, "a", floor(col("id") / 10))
    table.merge(spark.range(30))
    old_buckets = dict(draft.tables["a"]["folders"])
    table.merge(spark.range(25, 35), lambda df: df.distinct())
    assert sorted(
        old_buckets[folder]
        for folder in draft.tables["a"]["folders"]
        if folder in old_buckets
    ) == [0, 1]
    assert row_multiset(draft.read("a")) == row_multiset([n] for n in range(35))


def test_small_file_compaction_preserves_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starloom.storage.buckets.MAX_FOLDERS_PER_BUCKET", 2)
    draft = warehouse.current().draft()
    for i in range(3):
        df = spark.range(i, i + 1)
        BucketedTable(draft, "bucketed", floor(col("id") / 10)).write(df)
        draft.append("plain", df)
    draft.commit()
    version = compact(warehouse, "plain")
    for name in ("bucketed", "plain"):
        assert len(version.tables[name]["folders"]) == 1
        assert row_multiset(version.read(name)) == row_multiset([[0], [1], [2]])
    with pytest.raises(ValueError, match="by bucket"):
        compact(warehouse, "bucketed")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(1))
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert unrelated_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
