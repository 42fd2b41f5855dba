"""Test pipeline stage chaining, resumption and handling of edge-case rows."""

from random import Random

import pytest

import corpus_pipeline
from starloom.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_text,
)
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe

CLEAN = range(60)
TOXIC = range(60, 80)
EXACT = range(80, 85)
NEAR = range(85, 90)


def as_rows(texts):
    return [
        (n, text, "en", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 100) for _ in CLEAN]
    # The insult is made up for the test.
    texts += [
        f"{random_text(rng, 50)} zorgling {random_text(rng, 50)} zorgling"
        for _ in TOXIC
    ]
    texts += [text.replace(" ", "", 1) for text in texts[:5]]
    texts += [f"{text} again" for text in texts[5:10]]
    create_dataframe(spark, DOCUMENTS_SCHEMA, as_rows(texts)).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [(n, int(n in TOXIC)) for n in range(0, 80, 2)]
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_dataframe(spark, DOCUMENTS_SCHEMA, []).dtypes
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["toxicity"] == [*CLEAN, *EXACT, *NEAR]
    assert ids_by_stage["exact_dedup"] == [*CLEAN, *NEAR]
    assert ids_by_stage["near_dedup"] == [*CLEAN]
    assert row_multiset([n % 3] for n in ids_by_stage["source_mix"]) == {
        (0,): 40,
        (1,): 17,
        (2,): 33,
    }
    assert ids_by_stage["bpe"] == ids_by_stage["source_mix"]
    assert (
        docs.filter(
            "lossless AND n_tokens = size(token_ids) AND n_tokens > 100"
        ).count()
        == 90
    )
    assert row_multiset(
        corpus_pipeline.run(spark, folder).drop("token_ids")
    ) == row_multiset(docs.drop("token_ids"))


def test_interrupted_run_resumes_after_last_completed_stage(
    monkeypatch, warehouse, folder
):
    input_counts = []

    def keep_first_half(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.filter(docs.doc_id < input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", keep_first_half), ("second", keep_first_half)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.resume_pipeline(warehouse, folder)
    assert list(warehouse.current().tables) == ["first"]
    version = corpus_pipeline.resume_pipeline(warehouse, folder)
    assert (
        corpus_pipeline.resume_pipeline(warehouse, f"{folder}/").number
        == version.number
    )
    assert input_counts == [90, 45, 45]
    metrics_df = corpus_pipeline.compute_stage_metrics(version, folder).filter(
        "source = 's0'"
    )
    expected = [(0, "input", 30), (1, "first", 15), (2, "second", 8)]
    assert row_multiset(metrics_df.select("step", "stage", "n_rows")) == row_multiset(
        expected
    )
    with pytest.raises(ValueError, match="not begun with"):
        corpus_pipeline.resume_pipeline(warehouse, f"{folder}/other")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = as_rows([*EDGE_CASE_TEXTS, random_text(Random(2), 100_000)])
    rows += [*rows[:6], (None,) * 5, (None, "x", None, None, None)]
    docs = with_conflicting_columns(create_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    result_df = stage(spark, docs, folder)
    if name == "bpe":
        assert result_df.filter("lossless AND score = 'extra'").count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes and set() < set(
            row_multiset(result_df)
        ) <= set(row_multiset(docs))
    assert stage(spark, docs.limit(0), folder).collect() == []
