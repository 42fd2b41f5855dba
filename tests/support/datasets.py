"""Builders for a small edge-case dataset and an empty dataset with the same schemas.

All names, addresses, numbers and corrupted values are synthetic.
"""

import csv
import io
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.specs.retail import RETAIL
from tests.support.workbooks import build_workbook

PREFIXES = ("Cust_", "Ord_", "Prod_", "SHP_")
EDGE_CASE_NUMBERS = (
    *(
        "",
        " ",
        "0",
        "-0",
        "-7",
        "+7",
        "007",
        " 7 ",
        "7      ",
        "7\t",
        "\t7",
        "7\n",
        "7\x7f",
        "+-7",
    ),
    *(
        "7\N{NO-BREAK SPACE}",
        "\N{FULLWIDTH DIGIT SEVEN}",
        "7.0",
        "7.",
        "1e1",
        "0x7",
        "1_0",
        "1 0",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 30 + "8",
        "9" * 40,
        "7L",
    ),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        " ",
        "n/a",
        "31-02-2022",
        "29-02-1900",
        "29-02-2000",
        "12-25-2023",
        "1/2/03",
    ),
    *(
        "01-01-49",
        "01-01-50",
        "20240229",
        "2024.2.9",
        "00-00-0000",
        "01-01-0000",
        "01-01-0001",
    ),
    *(
        "10-10-1582",
        "31-12-1752",
        "01-01-1753",
        "31-12-9999",
        " 03-04-2022 7:05 ",
        "23-1-5",
    ),
    *(
        "03-04-2022 24:00",
        "03-04-2022  7:05",
        "03.04.2022 23:59:59.123",
        "03-04-2022\n",
        "2022",
    ),
    *(
        "2022-04-03T08:00:00",
        "1T-01-2021",
        "3 Mar 2022",
        "03-04-202",
        "44235",
        "00000101",
    ),
)
EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    "\N{KELVIN SIGN}iln",
    "kiln",
    "KILN ",
    "É",
    "é",
    "📦",
    'it\'s \\ "so"',
)
NAMES = (
    *(
        "Ansa Velk",
        "ansa  velk ",
        "Ansa Velks",
        "Ansa Vel",
        "Anse Velk",
        "Nasa Velk",
        "ÄNSA VELK",
    ),
    *(
        "a",
        "b",
        "ab",
        "aab",
        "📦",
        "📦📦",
        "x" * 63,
        "x" * 64,
        "x" * 65,
        "x" * 64 + "y",
    ),
    *("y" + "x" * 128, "x" * 128, "x" * 70 + "y" + "x" * 57, None, "  "),
)
NOTES = (
    None,
    None,
    'ring "twice", then\nwait',
    "a\r\nb",
    "#1 \\n",
    ",",
    '"',
    " ",
    "long, " * 3000,
)
# Falls in the Europe/Berlin DST gap, when clocks skip from 02:00 to 03:00.
NEAR_DST_TRANSITION = datetime(2025, 3, 30, 2, 30)


class EdgeCaseGenerator:
    """Generate random rows with colliding, skewed keys. Key 1 gets about a third of the facts."""

    def __init__(self, seed: int = 0, dirt: float = 0.06) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.dirt = dirt

    def sometimes(
        self, edge_cases: Sequence, default: object, rate_multiplier: float = 1
    ) -> object:
        return (
            self.pick(edge_cases)
            if self.random.random() < self.dirt * rate_multiplier
            else default
        )

    def id(self, prefix: str, key: int) -> str | None:
        variants = [
            f"{prefix.upper()}0{key}",
            f"{prefix} {key} ",
            f"{key}{prefix}",
            f"Ré📦-{key}",
        ]
        edge_case_ids = [None] * 5 + [prefix + number for number in EDGE_CASE_NUMBERS]
        nested_prefix_id = f"{prefix[:2]}{prefix}{prefix[2:]}{key}"
        default_id = self.sometimes(
            [*variants, nested_prefix_id, f"{prefix * 2}{key}"], f"{prefix}{key}"
        )
        return f"{prefix}1" if key == 1 else self.sometimes(edge_case_ids, default_id)

    def key(self, max_key: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, max_key)

    def date(self) -> str | None:
        day = self.random.randint(1, 14)
        month = self.random.randint(5, 8)
        return self.sometimes(EDGE_CASE_DATES, f"{day:02}-{month:02}-2024", 4)

    def label(self, *choices: str) -> str | None:
        return self.sometimes(EDGE_CASE_LABELS, self.pick(choices), 3)

    def customer(self, key: int) -> tuple:
        number = self.random.randint(1, 60)
        email = self.sometimes(
            [None, "none", f" U{number}@X.EXAMPLE"], f"u{number}@x.example", 5
        )
        number = self.random.randint(1, 90)
        phone = self.sometimes([None, "-", f"(999) {number}"], f"+999 {number}", 5)
        parent_id = self.pick(
            [None, self.id("Cust_", key - 1), self.id("Cust_", self.key(45))]
        )
        labels = self.label("North", " north", "South"), self.label("home", "firm")
        return self.id("Cust_", key), self.pick(NAMES), email, phone, *labels, parent_id

    def order(self, key: int) -> tuple:
        return (
            self.id("Ord_", key),
            self.date(),
            self.label("low", "high"),
            self.pick(NOTES),
        )

    def product(self, key: int) -> tuple:
        price = self.sometimes([None], Decimal(self.random.randint(0, 300)) / 4)
        return (
            self.id("Prod_", key),
            self.label("lamp", "desk"),
            self.label("paper", "ink"),
            price,
        )

    def shipment(self, key: int) -> tuple:
        labels = self.label("air", "courier", "road"), self.label("Naskby", "Olvgate")
        return self.id("SHP_", key), self.date(), *labels

    def line(self, max_keys: Sequence[int] = (42, 88, 16, 88)) -> tuple:
        ids = [
            self.id(prefix, self.key(max_key))
            for prefix, max_key in zip(PREFIXES, max_keys)
        ]
        quantity = self.sometimes(
            [None, 0, -3, 2**31 - 1], self.random.randint(1, 2), 2
        )
        discount = self.sometimes(
            [None, Decimal("1.01"), Decimal(-1), Decimal(1)], Decimal(0), 2
        )
        amounts = [None, Decimal("-5.50"), Decimal("9999999999.99")]
        return (
            *ids,
            quantity,
            discount,
            self.sometimes(amounts, Decimal(self.key(3)) / 4, 2),
        )

    def dimension(
        self, row_factory: Callable[[int], tuple], max_key: int
    ) -> list[tuple]:
        rows = [row_factory(key) for key in range(1, max_key + 1)]
        return [*rows, rows[-1], row_factory(max_key - 1), (None,) * len(rows[0])]

    def feed(self, row_factory: Callable[[], tuple], count: int) -> list[tuple]:
        """Generate out-of-order messages with timestamp ties, sparse IDs and one heavily duplicated message."""
        messages = []
        for number in self.random.sample(range(-5, count), count):
            received_at = NEAR_DST_TRANSITION + timedelta(
                hours=12 * self.random.randint(-12, 12)
            )
            delay = timedelta(hours=self.pick([0, 0, 1, 12, 24, 24.001, 72, -1]))
            sent_at = self.sometimes([None], received_at - delay, 3)
            messages.append((number * 30_000, sent_at, received_at, *row_factory()))
        messages += [messages[0]] * (count // 2) + self.random.sample(
            messages, count // 10
        )
        return self.random.sample(messages, len(messages))

    def change(self) -> tuple:
        operation = self.sometimes(
            [None, "touch", " delete"], self.pick(["upsert", "UPSERT", "Delete"])
        )
        return operation, *self.customer(self.key(50))

    def export(self, seller_index: int) -> dict[str, list[list]]:
        """Generate a seller's small star schema with its own key range and a header row per table."""
        keys = range(10 * seller_index + 2, 10 * seller_index + 6)
        row_factories = (self.customer, self.order, self.product, self.shipment)
        tables = [[row_factory(key) for key in keys] for row_factory in row_factories]
        ids = (
            [self.id(prefix, self.pick(keys)) for prefix in PREFIXES] for _ in range(8)
        )
        tables.append([(*foreign_keys, *self.line()[4:]) for foreign_keys in ids])
        for rows in tables:
            rows[:] = self.sometimes([rows[1:], [*rows, rows[0]]], rows, 6)
        return {
            table.name: [table.column_names, *map(list, rows)]
            for table, rows in zip(RETAIL.tables, tables)
        }


def csv_text(rows: Sequence[Sequence], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def _csv_files() -> list[tuple]:
    files = []
    for delivery_id in range(40):
        generator = EdgeCaseGenerator(delivery_id, dirt=0.01 if delivery_id % 4 else 0)
        for name, rows in generator.export(delivery_id).items():
            rows = generator.sometimes(
                [[], rows[1:], [*rows, ["x"], [""], [*rows[1], None]]], rows, 3
            )
            line_ending = generator.pick(["\n", "\r\n", "\n\n"])
            quoting = generator.pick([0, csv.QUOTE_ALL])
            prefix = generator.pick(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n"])
            text = prefix + csv_text(rows, lineterminator=line_ending, quoting=quoting)
            file_name = generator.pick([f"{name}.csv", f"{name.upper()}.2.CSV", name])
            files.append(
                (
                    delivery_id,
                    file_name,
                    generator.pick([text, text.removesuffix(line_ending)]),
                )
            )
    shipping_rows = [
        RETAIL["shipping_dimen"].column_names,
        *[[None, d, "1", "1.5"] for d in EDGE_CASE_DATES],
    ]
    files += [
        *[files[4]] * 3,
        (40, "readme.txt", 'an "open quote'),
        (41, "shipping_dimen.csv", csv_text(shipping_rows)),
        (
            41,
            "shipping_dimen.csv",
            csv_text([shipping_rows[0], [1, "12/25/23", 2, None]]),
        ),
        (
            41,
            "shipping_dimen.csv",
            csv_text([shipping_rows[0], [1, "99-12-5", 2, None]]),
        ),
        (41, "shipping_dimen.csv", csv_text(shipping_rows[:1])),
        (41, "mar\N{KELVIN SIGN}et_fact.csv", files[4][2]),
        (2**40, "prod_dimen.csv", "\N{ZERO WIDTH NO-BREAK SPACE}"),
        (
            2**40,
            "prod_dimen.csv",
            "prod_id,product_name,product_category,list_price,\n1,2,3,4,\n",
        ),
    ]
    return [
        (file_id, delivery_id, NEAR_DST_TRANSITION, *file)
        for file_id, (delivery_id, *file) in enumerate(files)
    ]


def _workbook_files() -> list[tuple]:
    workbooks = []
    for index in range(9):
        sheets = EdgeCaseGenerator(index, dirt=0.03).export(index)
        sheets["orders_dimen"][1][1] = 45000.75 + index
        sheets["orders_dimen"] += [
            [],
            ["", None, None, None, "aside"],
            [7, None, 45000],
        ]
        sheets["Market_Fact$"] = sheets.pop("market_fact")
        if index == 1:
            sheets["PROD_DIMEN$"] = sheets["prod_dimen"]
        elif index == 2:
            sheets["cust_dimen$$"] = sheets.pop("cust_dimen")
        elif index == 3:
            sheets["orders_dimen"][0] = sheets["orders_dimen"][0][::-1]
        elif index == 4:
            sheets["prod_dimen"], sheets["shipping_dimen"] = [], [
                [],
                *sheets["shipping_dimen"],
            ]
        workbooks.append(
            build_workbook(sheets, ("inline", "shared", "rich")[index % 3])
        )
    workbooks += [workbooks[0][:-200], b"", build_workbook({"Remarks": [["nothing"]]})]
    return [
        (index, NEAR_DST_TRANSITION, "export.xlsx", workbook)
        for index, workbook in enumerate(workbooks)
    ]


def _wholesale_tables(generator: EdgeCaseGenerator) -> dict[str, list[tuple]]:
    def random_foreign_key(max_key: int) -> int | None:
        return generator.sometimes([None, 999], generator.key(max_key))

    def random_measure() -> float | None:
        return generator.sometimes([None, float("nan"), -1.0, 0.0, -0.0], 5.0, 6)

    return {
        "nation": [(key,) for key in range(5)],
        "customer": [
            (key, None, random_foreign_key(4), random_measure()) for key in range(40)
        ],
        "supplier": [(key, None, random_foreign_key(4)) for key in range(30)],
        "part": [(key,) for key in range(9)],
        "orders": [(key, random_foreign_key(39)) for key in range(60)],
        "lineitem": [
            (
                generator.key(62),
                random_foreign_key(8),
                random_foreign_key(29),
                1,
                random_measure(),
            )
            for _ in range(150)
        ]
        * 2,
    }


def edge_case_tables() -> dict[str, list[tuple]]:
    generator = EdgeCaseGenerator()
    fact_rows = [generator.line() for _ in range(900)]
    return {
        "cust_dimen": generator.dimension(generator.customer, 48),
        "orders_dimen": generator.dimension(generator.order, 80),
        "prod_dimen": generator.dimension(generator.product, 18),
        "shipping_dimen": [
            *generator.dimension(generator.shipment, 80),
            *[
                (f"SHP_{n}", text, "air", "Naskby")
                for n, text in zip(EDGE_CASE_NUMBERS * 2, EDGE_CASE_DATES)
            ],
        ],
        "market_fact": [*fact_rows, *fact_rows[:40], (None,) * 7],
        "fact_feed": generator.feed(generator.line, 200),
        "orders_feed": generator.feed(
            lambda: generator.order(72 + generator.key(20)), 40
        ),
        "shipping_feed": generator.feed(
            lambda: generator.shipment(generator.pick([1, 72 + generator.key(20)])), 70
        ),
        "cust_feed": generator.feed(generator.change, 120),
        "csv_files": _csv_files(),
        "workbook_files": _workbook_files(),
        **_wholesale_tables(generator),
    }


def write_tables(output_dir: Path, reference_dir: Path, empty: bool = False) -> Path:
    """Write the edge-case tables, optionally empty, using the schemas in ``reference_dir``."""
    for name, rows in edge_case_tables().items():
        schema = pq.ParquetDataset(reference_dir / f"{name}.parquet").schema
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir
