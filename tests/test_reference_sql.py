"""Every report that has reference SQL gives the same rows in Spark and in DuckDB."""

import os

import pytest

from shelfgraph import reference_sql
from shelfgraph.plans import folder as reports
from tests.compare import diff, duck

QUERIES = sorted(reference_sql.all_queries())


@pytest.fixture(scope="module", params=["sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, folder, con, name):
    spark_rows = getattr(reports, name)(spark, folder).collect()
    duck_rows = con.execute(reference_sql.all_queries()[name]).fetchall()
    problem = diff(spark_rows, duck_rows)
    assert not problem, f"{name}: {len(spark_rows)} vs {len(duck_rows)} rows\n{problem}"


def test_odd_tables_parse_like_reference(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.exists(f"{folder}/dump_lines.parquet"):
        pytest.skip("no odd tables next to the data folder")
    con = duck(folder)
    for name in ("read_triples", "build_book_catalog", "build_search_index"):
        problem = diff(getattr(reports, name)(spark, folder).collect(),
                       con.execute(reference_sql.all_queries()[name]).fetchall())
        assert not problem, f"{name}\n{problem}"
