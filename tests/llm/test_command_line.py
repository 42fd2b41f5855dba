"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from starloom.llm.__main__ import COMMANDS, main
from tests.llm.support import documents
from tests.support.answers import row_multiset


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["ab", "a b", "c"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = ["exact_duplicates", str(tmp_path), str(tmp_path / "copies")]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    output_df = spark.read.parquet(argv[-1]).select("doc_id", "keep_id")
    assert row_multiset(output_df) == row_multiset([(0, 1), (1, 1), (2, 2)])


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in COMMANDS} <= set(
        capsys.readouterr().out.split()
    )
