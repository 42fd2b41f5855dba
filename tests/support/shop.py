"""A synthetic two-table schema covering every constraint type, with rows that violate them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.keys import RemoveToken
from starloom.specs.model import (
    Check,
    Field,
    ForeignKey,
    Index,
    PrimaryKey,
    SchemaSpec,
    TableSpec,
    Unique,
)
from tests.support.frames import create_dataframe

BUYERS = TableSpec(
    "buyers",
    fields=(
        Field("buyer", "int", RemoveToken("B-")),
        Field("email"),
        Field("joined", "date"),
    ),
    primary_key=PrimaryKey("pk_buyer", ("buyer",)),
    uniques=(Unique("uq_email", ("email",)),),
)
SALES = TableSpec(
    "sales",
    fields=(
        Field("buyer", "int", RemoveToken("B-"), required=True),
        Field("amount", "int"),
        Field("channel", default="web"),
    ),
    foreign_keys=(ForeignKey("fk_buyer", ("buyer",), "buyers"),),
    checks=(Check("ck_amount", ("amount",), "amount > 0"),),
    index=Index("ix_buyer", ("buyer",)),
)
SHOP = SchemaSpec("shop", (SALES, BUYERS), date_order="mdy")

_CLEAN_BUYERS = [("B-1", "a@x.example", "12/25/2023"), ("b-02", None, None)]
_DIRTY_BUYERS = [
    ("B-3", "c@x.example", "25/12/2023"),
    ("B-4", "d@x.example", None),
    ("B-04", "e@x.example", None),
    ("B-5", "f@x.example", None),
    ("B-6", "f@x.example", None),
    ("B-x", "g@x.example", None),
    (None, "h@x.example", None),
]
_CLEAN_SALES = [("B-1", "10", "kept"), ("B-1", "10", "kept"), ("B-1", None, None)]
_DIRTY_SALES = [
    ("B-1", "0", None),
    ("B-4", "1", "late"),
    ("B-5", "-1", None),
    ("B-9", "1", None),
]


def create_shop_tables(spark: SparkSession, dirty: bool = True) -> dict[str, DataFrame]:
    """Create the raw tables. ``sales`` omits ``channel`` and has a column not in the schema."""
    buyers = _CLEAN_BUYERS + (_DIRTY_BUYERS if dirty else [])
    sales = _CLEAN_SALES + (_DIRTY_SALES if dirty else [])
    return {
        "buyers": create_dataframe(
            spark, "buyer string, email string, joined string", buyers
        ),
        "sales": create_dataframe(
            spark, "buyer string, amount string, `free text` string", sales
        ),
    }


def create_bulk_shop_tables(
    spark: SparkSession, num_buyers: int
) -> dict[str, DataFrame]:
    """Create valid raw tables with ``num_buyers`` buyers and one sale per buyer."""
    ids_df = spark.range(num_buyers).selectExpr("concat('B-', id) AS buyer")
    return {"buyers": ids_df.withColumn("email", ids_df.buyer), "sales": ids_df}


def create_message_feed(
    spark: SparkSession, payload_schema: str, payloads: dict[int, tuple]
) -> DataFrame:
    """Create a feed in which message n is sent and received at minute n."""
    envelope_schema = (
        "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"
    )
    messages = [
        (n, *[datetime(2025, 1, 1, 0, n)] * 2, *row) for n, row in payloads.items()
    ]
    return create_dataframe(spark, f"{envelope_schema}, {payload_schema}", messages)
