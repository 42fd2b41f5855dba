"""End-to-end CLI tests, from CSV ingestion to warehouse maintenance."""

import json

from starloom.cli import main
from starloom.queries.catalog import all_queries
from tests.support.answers import row_multiset
from tests.support.shop import create_message_feed

DEPOTS = {
    "name": "depots",
    "fields": [
        {"name": "id", "type": "int", "id_rule": {"token": "D"}},
        {"name": "town"},
    ],
    "primary_key": {"name": "pk", "columns": ["id"]},
}


def test_prepare_modify_and_inspect_warehouse(spark, tmp_path, capsys):
    spec_path, input_dir, warehouse_dir, feed_dir = (
        tmp_path / name for name in ("spec.json", "landed", "out", "feed")
    )
    spec_path.write_text(json.dumps({"name": "network", "tables": [DEPOTS]}))
    input_dir.mkdir()
    (input_dir / "depots.csv").write_text("id,town\nD1,Naskby\nDx,Nowhere\n")
    create_message_feed(
        spark, "id string, town string", {1: ("D2", "Olvgate")}
    ).write.parquet(str(feed_dir))

    def run_cli(*args):
        return main(["--spec", str(spec_path), *map(str, args)])

    assert (
        run_cli("prepare", input_dir, warehouse_dir, "--format", "csv", "--strict") == 1
    )
    assert "refused: 1 rows of depots" in capsys.readouterr().err
    assert run_cli("prepare", input_dir, warehouse_dir, "--format", "csv") == 0
    assert run_cli("append", warehouse_dir, "--feed", "depots", feed_dir) == 0
    assert run_cli("recluster", warehouse_dir, "depots") == 0
    assert "version 3" in capsys.readouterr().out
    assert run_cli("show", warehouse_dir, "depots", "--output", tmp_path / "copy") == 0
    exported_df = spark.read.parquet(str(tmp_path / "copy")).select("id", "town")
    assert row_multiset(exported_df) == row_multiset([(1, "Naskby"), (2, "Olvgate")])
    assert run_cli("audit", warehouse_dir) == 0
    assert "PRIMARY_KEY_CONSTRAINT" in capsys.readouterr().out

    assert run_cli("update", warehouse_dir, "depots", "--set", "id", "1") == 1
    assert run_cli("lift", warehouse_dir, "depots", "pk") == 0
    assert (
        run_cli(
            "update", warehouse_dir, "depots", "--set", "id", "1", "--where", "id = 2"
        )
        == 0
    )
    assert run_cli("constrain", warehouse_dir) == 1
    assert capsys.readouterr().err.count("depots.pk (2)") == 2
    assert run_cli("prepare", input_dir, warehouse_dir, "--format", "large-csv") == 0
    assert run_cli("retire", warehouse_dir, "--keep", 1) == 0


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())
