"""The command line builds an index and answers a search."""

import json

from shelfgraph import cli


def test_index_then_search(spark, scratch, data_dir, capsys):
    feed = f"{data_dir}/sf0.001/catalog_feed.parquet"
    assert cli.main(["index", "--feed", feed, "--index", f"{scratch}/index"]) == 0
    capsys.readouterr()
    assert cli.main(["search", "--index", f"{scratch}/index", "--field", "type.object.name",
                     "--text", "lyrvo", "--k", "3"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert 0 < len(rows) <= 3
    assert all("lyrvo" in " ".join(r["names"]).lower() for r in rows)
