"""Fixtures exposing the test corpus as a directory path and as Python records."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(folders: dict[str, Path]) -> str:
    return str(folders["sf0.01"])


@pytest.fixture(scope="session")
def corpus(corpus_folder: str) -> list[dict]:
    return (
        pq.read_table(f"{corpus_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
