"""Retail star schema: an order line fact with customer, order, product and shipment dimensions."""

from starloom.functions.keys import DropPrefix, RemoveToken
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

# Each join key is declared once so the fact and dimension tables normalize it the same way.
CUST_ID = Field("cust_id", "int", RemoveToken("Cust_"), required=True)
ORD_ID = Field("ord_id", "int", DropPrefix(4, usual_prefix="Ord_"), required=True)
PROD_ID = Field("prod_id", "int", RemoveToken("Prod_"), required=True)
SHIP_ID = Field("ship_id", "int", RemoveToken("SHP_"), required=True)

CUSTOMERS = TableSpec(
    "cust_dimen",
    fields=(
        CUST_ID,
        Field("customer_name"),
        Field("email"),
        Field("phone"),
        Field("province"),
        Field("customer_segment"),
        Field("parent_cust_id"),
    ),
    primary_key=PrimaryKey("pk_1", ("cust_id",)),
)
ORDERS = TableSpec(
    "orders_dimen",
    fields=(
        ORD_ID,
        Field("order_date", "date"),
        Field("order_priority"),
        Field("order_note"),
    ),
    primary_key=PrimaryKey("pk_2", ("ord_id",)),
)
PRODUCTS = TableSpec(
    "prod_dimen",
    fields=(
        PROD_ID,
        Field("product_name"),
        Field("product_category"),
        Field("list_price", "decimal(12,2)"),
    ),
    primary_key=PrimaryKey("pk_3", ("prod_id",)),
)
SHIPMENTS = TableSpec(
    "shipping_dimen",
    fields=(SHIP_ID, Field("ship_date", "date"), Field("ship_mode"), Field("depot")),
    primary_key=PrimaryKey("pk_4", ("ship_id",)),
)
FACTS = TableSpec(
    "market_fact",
    fields=(
        CUST_ID,
        ORD_ID,
        PROD_ID,
        SHIP_ID,
        Field("order_quantity", "int"),
        Field("discount", "decimal(4,2)"),
        Field("sales_amount", "decimal(12,2)"),
    ),
    foreign_keys=(
        ForeignKey("fk_1", ("cust_id",), CUSTOMERS.name),
        ForeignKey("fk_2", ("ord_id",), ORDERS.name),
        ForeignKey("fk_3", ("prod_id",), PRODUCTS.name),
        ForeignKey("fk_4", ("ship_id",), SHIPMENTS.name),
    ),
    index=Index("CLS_INX_1", ("cust_id",)),
)

DIMENSIONS = (CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS)
RETAIL = SchemaSpec("dbo", (*DIMENSIONS, FACTS))

KEYS = ("cust_id", "ord_id", "prod_id", "ship_id")
DATE_COLUMNS = ((ORDERS, "order_date"), (SHIPMENTS, "ship_date"))
LABEL_COLUMNS = (
    (CUSTOMERS, "province"),
    (CUSTOMERS, "customer_segment"),
    (ORDERS, "order_priority"),
    (PRODUCTS, "product_category"),
    (SHIPMENTS, "ship_mode"),
    (SHIPMENTS, "depot"),
)

# These rules are reported but not enforced: returns and shared contact details are legitimate.
LINE_RULES = (
    Check("ck_quantity", ("order_quantity",), "order_quantity > 0"),
    Check("ck_discount", ("discount",), "discount BETWEEN 0 AND 1"),
    Check("ck_amount", ("sales_amount",), "sales_amount >= 0"),
)
CONTACT_RULES = (
    Unique("uq_email", ("email",)),
    Unique("uq_name_phone", ("customer_name", "phone")),
)
