"""Approximate reports stay within their error bounds of the exact ones."""

import pytest

from shelfgraph.operators import index as index_ops
from shelfgraph.plans import folder as reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_predicate_estimates_within_bounds(spark, folder):
    exact = {r.predicate: r for r in reports.predicate_profile(spark, folder).collect()}
    approx = {r.predicate: r for r in reports.approx_predicate_profile(spark, folder).collect()}
    assert sorted(exact) == sorted(approx)
    for p, e in exact.items():
        a = approx[p]
        assert a.triples == e.triples
        for est, true in ((a.subjects_est, e.subjects), (a.objects_est, e.objects)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_top_terms_of_a_flat_field(spark):
    rows = [("f", f"rare{i}", str(i)) for i in range(2000)] + [("f", f"wide{i}", str(b)) for i in range(120) for b in range(5)]
    got = index_ops.approx_top_terms(spark.createDataFrame(rows, "field string, term string, id string"), 100).collect()
    assert len(got) == 100 and {r.df_est for r in got} == {5.0}


def test_top_terms_within_bounds(spark, folder):
    index = reports.feed_index(spark, folder)
    k = 20
    got = index_ops.approx_top_terms(index.postings(), k).collect()
    df = {(r.field, r.term): r.df for r in index.term_stats().collect()}
    by_field = {}
    for (f, t), d in df.items():
        by_field.setdefault(f, []).append(d)
    returned = {(r.field, r.term): r.df_est for r in got}
    for f, dfs in by_field.items():
        dfs.sort(reverse=True)
        mine = [key for key in returned if key[0] == f]
        if len(dfs) <= k:
            assert len(mine) == len(dfs)
            continue
        t = dfs[k - 1]
        assert len(mine) <= k
        for (field, term), d in df.items():
            if field != f:
                continue
            if d >= 1.05 * t:
                assert (field, term) in returned
            if d < 0.95 * t:
                assert (field, term) not in returned
    for key, est in returned.items():
        assert abs(est - df[key]) <= 0.02 * df[key]
