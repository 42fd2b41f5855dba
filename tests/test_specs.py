"""Tests for defining and validating schema specs."""

import pytest

from starloom.functions.keys import RemoveToken
from starloom.specs.model import Field, ForeignKey, PrimaryKey, SchemaSpec, TableSpec
from starloom.specs.retail import RETAIL


def table(name, *parents):
    foreign_keys = tuple(
        ForeignKey(f"to_{parent}", (parent,), parent) for parent in parents
    )
    return TableSpec(
        name, primary_key=PrimaryKey("pk", ("id",)), foreign_keys=foreign_keys
    )


def test_levels_are_topologically_sorted_regardless_of_declaration_order():
    tables = (
        table("line", "order", "item"),
        table("order", "buyer"),
        table("item"),
        table("buyer"),
    )
    for declared_tables in (tables, tables[::-1]):
        levels = [
            [t.name for t in level]
            for level in SchemaSpec("shop", declared_tables).levels()
        ]
        assert levels == [["buyer", "item"], ["order"], ["line"]]


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ((table("a", "b"), table("b", "a")), "cycle"),
        ((table("a", "a"),), "cycle"),
        ((table("a", "b"),), "unknown table"),
        ((table("a", "b"), TableSpec("b")), "does not fit"),
        ((table("a"), table("a")), "twice"),
        ((table("a", "b", "b"), table("b")), "one name"),
    ],
)
def test_invalid_schemas_are_rejected(tables, complaint):
    with pytest.raises(ValueError, match=complaint):
        SchemaSpec("shop", tables)


def test_from_dict_matches_spec_defined_in_code():
    id_rule = {"length": 4, "usual_prefix": "Ord_"}
    fields = [
        {"name": "ord_id", "type": "int", "id_rule": id_rule, "required": True},
        {"name": "order_date", "type": "date"},
        {"name": "order_priority"},
        {"name": "order_note"},
    ]
    primary_key = {"name": "pk_2", "columns": ["ord_id"]}
    orders = {"name": "orders_dimen", "fields": fields, "primary_key": primary_key}
    assert SchemaSpec.from_dict({"name": "dbo", "tables": [orders]}) == RETAIL.only(
        "orders_dimen"
    )


def test_unknown_config_key_raises():
    with pytest.raises(TypeError, match="foreign_key"):
        SchemaSpec.from_dict(
            {"name": "shop", "tables": [{"name": "a", "foreign_key": []}]}
        )


def test_field_rejects_uppercase_type_and_id_rule_on_non_integer_type():
    with pytest.raises(ValueError, match="lower case"):
        Field("day", "DATE")
    with pytest.raises(ValueError, match="integer type"):
        Field("buyer", id_rule=RemoveToken("B-"))
