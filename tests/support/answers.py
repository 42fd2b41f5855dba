"""Helpers for collecting query results as Python values and comparing them."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starloom.queries.sql import over_terms

DATASETS = ("sf0.001", "awkward", "empty")


def parametrize_queries(
    *queries: str, datasets: Iterable[str] = DATASETS
) -> pytest.MarkDecorator:
    """Parametrize the ``answer`` fixture with every combination of query and dataset."""
    cases = [(query, dataset) for query in queries for dataset in datasets]
    return pytest.mark.parametrize("answer", cases, indirect=True, ids="-".join)


@dataclass(frozen=True)
class QueryResult:
    """A query's output and the directory containing its input tables."""

    query: str
    folder: Path
    table: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    def input(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def sql(self, body: str) -> pa.Table:
        """Run a DuckDB query on the input tables with the library's shared SQL definitions."""
        return run_sql(self.folder, over_terms(body))


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def row_multiset(rows: pa.Table | DataFrame | Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
