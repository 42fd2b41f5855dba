"""Tests for the outcomes and idempotency of changes to a stored star schema."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, year

from starloom.errors import DataRefused
from starloom.operators.star import Star
from starloom.plans.append import append_messages, message_verdicts
from starloom.plans.archive import archive_rows
from starloom.plans.increment import load_batch
from starloom.plans.masters import merge_duplicate_keys
from starloom.plans.merge import merge_changes
from starloom.plans.prepare import prepare
from starloom.plans.publish import publish_star, update
from starloom.plans.replay import replay_quarantine
from starloom.queries.maintenance import BATCH_STARTS
from starloom.specs.retail import FACTS, KEYS
from tests.support.answers import parametrize_queries, row_multiset
from tests.support.frames import failing
from tests.support.shop import SHOP, create_message_feed, create_shop_tables

NEW_BUYER_SCHEMA = "buyer string, email string"
NEW_SALE_SCHEMA = "buyer string, amount string"
CHANGE_SCHEMA = "change_kind string, buyer string, email string"


@pytest.fixture
def shop(spark, warehouse):
    prepare(create_shop_tables(spark), warehouse, SHOP, report=False)
    return warehouse


def collect_tables(version, *names):
    return {name: row_multiset(version.read(name)) for name in names}


def collect_verdicts(version, name):
    return [verdict for _, verdict in sorted(message_verdicts(version, name).collect())]


def test_append_validates_within_batch_and_against_existing_rows(spark, shop):
    buyers = {
        1: ("B-7", "new@x.example"),
        2: ("B-1", "other@x.example"),
        3: ("B-8", "a@x.example"),
        4: ("B-10", "p@x.example"),
        5: ("B-010", "q@x.example"),
        6: ("B-", "r@x.example"),
    }
    sales = {
        1: ("B-7", "5"),
        2: ("B-7", "5"),
        3: ("B-10", "5"),
        4: ("B-1", "0"),
        5: (None, "1"),
    }
    feeds = {
        "buyers": create_message_feed(spark, NEW_BUYER_SCHEMA, buyers),
        "sales": create_message_feed(spark, NEW_SALE_SCHEMA, sales),
    }
    with pytest.raises(Exception, match="broken off"):
        append_messages(shop, SHOP, {**feeds, "sales": failing(feeds["sales"])})
    assert shop.current().number == 1

    first = append_messages(shop, SHOP, feeds)
    key_conflicts = ["key_exists", "key_exists", "repeated_key", "repeated_key"]
    assert collect_verdicts(first, "buyers") == ["appended", *key_conflicts, "no_key"]
    assert collect_verdicts(first, "sales") == [
        "appended",
        "appended",
        "fk_buyer",
        "ck_amount",
        "no_key",
    ]
    assert ("B-010",) in row_multiset(
        first.read("quarantine/buyers_feed").select("buyer")
    )
    tables = ("buyers", "sales", "quarantine/buyers_feed", "quarantine/sales_feed")
    assert collect_tables(
        append_messages(shop, SHOP, feeds), *tables
    ) == collect_tables(first, *tables)


def test_replay_loads_facts_with_late_arriving_parents_exactly_once(spark, shop):
    late_buyers = {1: ("B-4", "d@x.example"), 2: ("B-5", "f@x.example")}
    before = append_messages(
        shop,
        SHOP,
        {"buyers": create_message_feed(spark, NEW_BUYER_SCHEMA, late_buyers)},
    )
    first = replay_quarantine(shop, SHOP, "sales")
    assert row_multiset(first.read_added("sales", before)) == row_multiset(
        [(4, 1, "late", "web")]
    )
    assert row_multiset(
        first.read("quarantine/sales").select("buyer", "reason")
    ) == row_multiset(
        [("B-1", "broken_rule"), ("B-5", "broken_rule"), ("B-9", "no_parent")]
    )
    tables = ("sales", "quarantine/sales")
    assert collect_tables(
        replay_quarantine(shop, SHOP, "sales"), *tables
    ) == collect_tables(first, *tables)


def test_merge_preserves_referential_integrity_and_ignores_duplicate_and_stale_messages(
    spark, shop
):
    changes = {
        11: ("delete", "B-1", None),
        12: ("DELETE", "B-2", None),
        13: ("upsert", "B-3", "old@x.example"),
        14: ("upsert", "B-3", "new@x.example"),
        15: ("upsert", "B-7", None),
        16: ("delete", "B-8", None),
        17: ("touch", "B-3", None),
        18: ("upsert", "B-x", None),
    }
    first = merge_changes(
        shop, SHOP, "buyers", create_message_feed(spark, CHANGE_SCHEMA, changes)
    )
    emails = dict(first.read("buyers").select("buyer", "email").collect())
    assert emails == {1: "a@x.example", 3: "new@x.example", 7: None}
    outcomes = dict(first.read("merges/buyers").select("buyer", "outcome").collect())
    assert outcomes == {
        1: "delete_refused",
        2: "deleted",
        3: "updated",
        7: "inserted",
        8: "absent",
    }
    reasons = dict(
        first.read("quarantine/buyers_changes").select("message_id", "reason").collect()
    )
    assert reasons == {11: "delete_refused", 17: "unknown_kind", 18: "no_key"}

    replayed_df = create_message_feed(
        spark, CHANGE_SCHEMA, {**changes, 1: ("upsert", "B-2", "stale@x.example")}
    )
    tables = ("buyers", "merges/buyers", "quarantine/buyers_changes")
    assert collect_tables(
        merge_changes(shop, SHOP, "buyers", replayed_df), *tables
    ) == collect_tables(first, *tables)


def test_merge_rejects_unique_key_violation(spark, shop):
    conflicting_df = create_message_feed(
        spark, CHANGE_SCHEMA, {1: ("upsert", "B-3", "a@x.example")}
    )
    with pytest.raises(DataRefused, match="uq_email"):
        merge_changes(shop, SHOP, "buyers", conflicting_df)
    assert shop.current().number == 1


def test_feed_for_unknown_table_raises(spark, warehouse):
    with pytest.raises(ValueError, match="no table sale"):
        append_messages(
            warehouse, SHOP, {"sale": create_message_feed(spark, NEW_SALE_SCHEMA, {})}
        )
    with pytest.raises(KeyError, match="no table buyers"):
        append_messages(
            warehouse, SHOP, {"sales": create_message_feed(spark, NEW_SALE_SCHEMA, {})}
        )


def test_multi_feed_batch_is_atomic_and_idempotent(spark, shop):
    feeds = {
        "buyers": create_message_feed(
            spark, CHANGE_SCHEMA, {1: ("upsert", "B-9", "new@x.example")}
        ),
        "sales": create_message_feed(
            spark, NEW_SALE_SCHEMA, {1: ("B-9", "5"), 2: ("B-8", "6")}
        ),
    }
    with pytest.raises(Exception, match="broken off"):
        load_batch(shop, SHOP, {**feeds, "sales": failing(feeds["sales"])}, 1)
    assert shop.current().number == 1

    first = load_batch(shop, SHOP, feeds, 1)
    added_df = (
        first.read("sales")
        .filter("batch_no = 1")
        .select("buyer", "amount", "message_id")
    )
    assert row_multiset(added_df) == row_multiset([(9, 1, None), (9, 5, 1)])
    assert ("B-8", "no_parent") in row_multiset(
        first.read("quarantine/sales").select("buyer", "reason")
    )
    tables = ("buyers", "sales", "quarantine/sales")
    assert collect_tables(load_batch(shop, SHOP, feeds, 1), *tables) == collect_tables(
        first, *tables
    )


def test_batch_loads_into_star_schema_without_quarantine_tables(spark, warehouse):
    publish_star(warehouse, Star.from_raw(create_shop_tables(spark), SHOP))
    sales_df = create_message_feed(
        spark, NEW_SALE_SCHEMA, {1: ("B-2", "5"), 2: ("B-8", "6")}
    )
    version = load_batch(warehouse, SHOP, {"sales": sales_df}, 1)
    assert (
        version.read("sales").count(),
        version.read("quarantine/sales").count(),
    ) == (4, 1)


@parametrize_queries("star_incremental_load")
def test_incremental_load_matches_python_reference_implementation(answer):
    def fetch_rows(source_sql, batches=None):
        records = answer.sql(f"FROM {source_sql}").to_pylist()
        return [r for r in records if not batches or get_batch_number(r) in batches]

    def get_batch_number(message):
        return 1 + bisect_right(BATCH_STARTS, message["received_at"].isoformat())

    lookup_columns = dict(
        zip(KEYS, ["province", "order_date", "product_name", "ship_date"])
    )
    dimension_tables = [
        "star_customers",
        "star_orders",
        "star_products",
        "star_shipments",
    ]
    parents = {
        key: {r[key]: r[lookup_columns[key]] for r in fetch_rows(t)}
        for key, t in zip(KEYS, dimension_tables)
    }
    facts = fetch_rows("typed_facts")
    for batch in range(5):
        referenced_customers = {fact["cust_id"] for fact in facts if "batch_no" in fact}
        changes = fetch_rows(
            "customer_changes ORDER BY changed_at, message_id", range(batch + 1)
        )
        for key, change in {change["cust_id"]: change for change in changes}.items():
            if not change["is_deleted"]:
                parents["cust_id"][key] = change["province"]
            elif key not in referenced_customers:
                parents["cust_id"].pop(key, None)
        for key, source in (
            ("ord_id", "order_messages"),
            ("ship_id", "shipment_messages"),
        ):
            new_rows = fetch_rows(f"{source} WHERE {key} IS NOT NULL", [batch])
            key_counts = Counter(row[key] for row in new_rows)
            unique_parents = {
                row[key]: row[lookup_columns[key]]
                for row in new_rows
                if key_counts[row[key]] == 1
            }
            parents[key] = unique_parents | parents[key]
        facts += fetch_rows("fact_messages", [batch])
        for fact in facts:
            if all(fact[key] in parents[key] for key in KEYS):
                fact.setdefault("batch_no", batch)
    fact_columns = [*FACTS.column_names, "message_id", "batch_no"]
    lookup_keys = KEYS[:2] + KEYS[3:]
    assert row_multiset(answer.table) == row_multiset(
        [
            *map(fact.get, fact_columns),
            *(parents[key][fact[key]] for key in lookup_keys),
        ]
        for fact in facts
        if "batch_no" in fact
    )


def test_merging_duplicate_keys_remaps_facts_and_updates_earlier_mappings(shop):
    def merge_keys(*keys):
        return merge_duplicate_keys(
            shop, SHOP, "buyers", [when(col("buyer").isin(*keys), "x")]
        )

    update(shop, "sales", buyer=lit(3))
    merge_keys(2, 3)
    merged = merge_keys(1, 2)
    assert row_multiset(merged.read("masters/buyers")) == row_multiset([(2, 1), (3, 1)])
    assert row_multiset(merged.read("sales").select("buyer")) == {(1,): 3}
    tables = ("buyers", "sales", "masters/buyers")
    assert collect_tables(merge_keys(1, 2), *tables) == collect_tables(merged, *tables)


def test_repeated_archiving_adds_only_newly_eligible_rows(shop):
    first = archive_rows(shop, SHOP, "buyers", year("joined") < 2024)
    assert (first.read("sales").count(), first.read("archive/sales").count()) == (0, 3)
    second = archive_rows(shop, SHOP, "buyers", col("buyer") <= 2)
    assert collect_tables(second, "archive/sales") == collect_tables(
        first, "archive/sales"
    )
    assert row_multiset(second.read("archive/buyers").select("buyer")) == row_multiset(
        [[1], [2]]
    )
    assert row_multiset(second.read("buyers").select("buyer")) == row_multiset([[3]])


def test_full_reload_preserves_archive_and_duplicate_archiving_is_rejected(spark, shop):
    archive_rows(shop, SHOP, "buyers", col("buyer") == 1)
    reloaded = prepare(create_shop_tables(spark), shop, SHOP, report=False)
    assert (
        reloaded.read("archive/sales").count() == 3
        and reloaded.spec["archive/sales"].index
    )
    with pytest.raises(DataRefused, match="archive/buyers.pk_buyer"):
        archive_rows(shop, SHOP, "buyers", col("buyer") == 1)
