"""Test that CSV files split across tasks yield the same rows and rejections as whole-file reads."""

import csv
import io
from random import Random

import pyarrow.parquet as pq
import pytest

from starloom.plans.prepare import prepare_csv, prepare_large_csv
from starloom.sources import large_csv
from starloom.sources.landing import landed_csv_files
from starloom.sources.large_csv import import_large_files
from starloom.storage.scratch import Scratch
from tests.support.answers import row_multiset, final_plan
from tests.support.scans import counting_scans
from tests.support.shop import SHOP

# Edge-case values, including a multiline field whose lines look like records and span several splits.
CHANNELS = (
    "web",
    "",
    " a, b ",
    'say "hi"',
    "é\n",
    "\r\n\r\n",
    '"\n"',
    ',"\n",',
    "B-1,2,x\n" * 120,
)


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 400)
    session.conf.set("spark.sql.files.maxPartitionNum", 6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    return session


def to_csv(records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def test_split_and_whole_file_reads_produce_same_tables_and_rejections(
    spark, small_splits, tmp_path
):
    rng = Random(1)
    landing_dir = tmp_path / "landed files"
    sales = [
        [f"B-{rng.randrange(12)}", n, rng.choice(CHANNELS), "x"] for n in range(150)
    ]
    ragged_records = [record[: rng.choice([2, 3, 3, 3, 3, 4])] for record in sales]
    buyers = [[f"B-{n}", n, ""] for n in range(10)]
    contents = {
        "sales.csv": to_csv([["Buyer", "amount", "channel"], *ragged_records], "\r\n"),
        "sales.2.csv": 'buyer,amount,channel\nB-1,5,a 5" pipe\n\nB-2,6,"last\nline"',
        "sales.3.csv": "amount,buyer,channel\n1,B-1,web\n",
        "sales.4.csv": "",
        "sales.5.csv": "\n\r\n",
        "BUYERS.csv": "\N{BYTE ORDER MARK}\nbuyer,email,joined\n"
        + to_csv(buyers, "\n"),
        "readme.txt": 'no "table',
    }
    landing_dir.mkdir()
    for name, text in contents.items():
        (landing_dir / name).write_bytes(text.encode())
    assert (
        small_splits.read.text(str(landing_dir / "sales.csv")).rdd.getNumPartitions()
        > 1
    )

    whole_file_result = prepare_csv(
        landed_csv_files(spark, str(landing_dir)), str(tmp_path / "whole"), SHOP
    )
    split_result = prepare_large_csv(
        small_splits, str(landing_dir), str(tmp_path / "shared"), SHOP
    )
    for name in ("sales", "buyers", "quarantine/sales", "quarantine/csv_files"):
        expected = row_multiset(whole_file_result.read(name).drop("record_no"))
        assert (
            expected
            and row_multiset(split_result.read(name).drop("record_no")) == expected
        )


def test_unclosed_quote_does_not_consume_rest_of_large_file(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 500)
    (tmp_path / "sales.csv").write_text(
        'buyer,amount,channel\n"B-1,1\n' + "B-2,2,web\n" * 200
    )
    with Scratch(small_splits) as scratch:
        csv_import = import_large_files(small_splits, str(tmp_path), SHOP, scratch)
        assert csv_import.table("sales").count() == 200
        assert row_multiset(
            csv_import.quarantine().select("record_no", "record")
        ) == row_multiset([(1, '"B-1,1')])


def test_valid_single_line_records_are_scanned_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    # Synthetic data: one short record and one multiline record among many valid single-line records.
    valid_lines = [f"B-{n},{n},web\n" for n in range(3000)]
    records = [*valid_lines[:1500], "B-1,1\n", 'B-2,2,"a\nb"\n', *valid_lines[1500:]]
    (tmp_path / "sales.csv").write_text("buyer,amount,channel\n" + "".join(records))
    with Scratch(session) as scratch:
        with counting_scans(monkeypatch) as scans:
            csv_import = import_large_files(session, str(tmp_path), SHOP, scratch)
            rejected_rows = (
                csv_import.quarantine().select("record_no", "reason").collect()
            )
            assert csv_import.table("sales").count() == 3001
        assert row_multiset(rejected_rows) == row_multiset([(1501, "short_record")])
        staged_paths = [path for path in scans.elements() if path.endswith(".parquet")]
        assert (
            3000 < sum(pq.read_metadata(path).num_rows for path in staged_paths) < 3100
        )
        assert "Exchange hashpartitioning" not in final_plan(csv_import.table("sales"))


def test_malformed_record_numbers_are_independent_of_split_boundaries(
    small_splits, tmp_path
):
    # Synthetic edge cases: blank splits before the header, and a field whose lines look like records.
    multiline_value = "B-9,9,x\n" * 300
    edge_case_lines = f'B-1,1,web\nB-1,1,web\n,,\n\n\r\nB-2,2,"{multiline_value}"\nB-3\nB-4,4,a,b\r\nB-5,5,""\r\n'
    text = "\n" * 1500 + "buyer,amount,channel\n" + edge_case_lines * 2
    (tmp_path / "sales.csv").write_bytes(text.encode())
    with Scratch(small_splits) as scratch:
        csv_import = import_large_files(small_splits, str(tmp_path), SHOP, scratch)
        expected_rows = [
            *[("B-1", "1", "web")] * 2,
            (None,) * 3,
            ("B-2", "2", multiline_value),
            ("B-5", "5", None),
        ]
        assert row_multiset(
            csv_import.table("sales").drop("file_id", "delivery_id")
        ) == row_multiset(expected_rows * 2)
        expected_rejections = [
            (307, "B-3"),
            (308, "B-4,4,a,b"),
            (616, "B-3"),
            (617, "B-4,4,a,b"),
        ]
        assert row_multiset(
            csv_import.quarantine().select("record_no", "record")
        ) == row_multiset(expected_rejections)
