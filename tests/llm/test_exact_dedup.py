"""Tests for exact deduplication against a dict-based reference, with salting and hash collisions."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starloom.llm import exact_dedup
from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starloom.llm.queries import exact_duplicates
from starloom.llm.reference_sql import EXACT_DUPLICATES
from starloom.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    documents_with_ids,
)
from tests.support.answers import row_multiset, run_sql

DIGESTS = {
    "strong": exact_dedup.sha256,
    "colliding": lambda content: length(content) % 2,
}


@pytest.mark.parametrize("rows_per_salt", [3, 1000])
@pytest.mark.parametrize("digest", DIGESTS)
def test_groups_by_content_regardless_of_digest_and_salting(
    spread_spark, digest, rows_per_salt
):
    rng = Random(1)
    long_text = random_text(Random(2), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f" {long_text}",
        f"{long_text}!",
        "a\N{NO-BREAK SPACE}",
        "A",
    ]
    texts += ["".join(rng.choices("ab \t\n", k=rng.randint(0, 5))) for _ in range(400)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    result_df = find_exact_duplicates(
        documents(spread_spark, texts), rows_per_salt, DIGESTS[digest]
    )
    assert row_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == row_multiset(
        (member[1], min(group)[1], len(group), member == min(group))
        for group in groups.values()
        for member in group
    )


def test_salting_splits_skewed_group(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    ids = spark.range(0, 30_000, 1, 40)
    docs = ids.selectExpr("id AS doc_id", "if(id % 3 = 0, '', hex(id)) AS text")
    result_df = find_exact_duplicates(docs, rows_per_salt=100)
    assert result_df.filter("keep_id = 0 AND group_size = 10000").count() == 10_000
    assert materialized_dfs[0].agg(F.max("size")).first()[0] <= 1500


def test_keeps_one_row_per_group_and_ranks_null_ids_last(spark):
    expected = [
        (1, "a b"),
        (1, "other"),
        (None, "alone"),
        (7, "tie"),
        (None, "twice"),
        (8, " "),
    ]
    duplicates = [
        (1, "a b"),
        (0, "ab"),
        (None, "tie"),
        (9, "tie"),
        (None, "twice"),
        (2, None),
    ]
    deduplicated_df = drop_exact_duplicates(
        documents_with_ids(spark, duplicates + expected)
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        documents_with_ids(spark, expected)
    )
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(Path(corpus_folder), EXACT_DUPLICATES)
    assert row_multiset(exact_duplicates(spark, corpus_folder)) == row_multiset(
        expected
    )
