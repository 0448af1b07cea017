"""Search operators against plain-Python versions and against each other."""

import re

import pytest
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.operators import search
from shelfgraph.plans import folder as reports
from tests.brute import BruteIndex, levenshtein


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def index(spark, folder):
    return reports.feed_index(spark, folder)


@pytest.fixture(scope="module")
def brute(index):
    return BruteIndex(index.fields().collect())


def scores(hits):
    return {r.id: r.score for r in hits.collect()}


def same(a, b):
    assert sorted(a) == sorted(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


@pytest.mark.parametrize("field,text", [
    (vocab.NAME, "lyrvo kiendsurk"), (vocab.NAME, "the lyrvo"), (vocab.DESCRIPTION, "traixsiend traixsiend"),
    (vocab.DESCRIPTION, "of the"), (vocab.AUTHOR, "national chixveas assembly"), (vocab.EDITIONS, "1978 11"),
])
def test_phrase_and_near_match_brute_force(index, brute, field, text):
    phrase = scores(search.match_phrase(index, field, text))
    same(phrase, brute.near(field, text, 0))
    assert set(phrase) <= set(scores(search.match_any(index, field, text)))
    same(scores(search.match_near(index, field, text, 0)), phrase)
    same(scores(search.match_near(index, field, text, 2)), brute.near(field, text, 2))


@pytest.mark.parametrize("field,text", [(vocab.NAME, "Lyrvo KIENDSURK lyrvo"), (vocab.DESCRIPTION, "staidreas, brous!")])
def test_any_word_matches_brute_force(index, brute, field, text):
    same(scores(search.match_any(index, field, text)), brute.any(field, text))
    same(scores(search.match_fields(index, {field: text})), brute.any(field, text))


def test_term_rejects_non_words(index):
    assert search.match_term(index, vocab.NAME, "lyrvo kiendsurk").count() == 0
    assert search.match_term(index, "no.such.field", "lyrvo").count() == 0
    assert search.match_any(index, vocab.NAME, "!!! ...").count() == 0


def test_constant_score_operators(index, brute):
    same(scores(search.match_wildcard(index, vocab.NAME, "ly?vo*")), brute.wildcard(vocab.NAME, "ly?vo*"))
    same(scores(search.match_wildcard(index, vocab.NAME, "kiend*")), brute.wildcard(vocab.NAME, "kiend*"))
    same(scores(search.match_regexp(index, vocab.NAME, "l[a-z]+o")),
         brute.constant(vocab.NAME, lambda t: re.fullmatch("l[a-z]+o", t) is not None))
    assert search.match_regexp(index, vocab.NAME, "(unclosed").count() == 0
    same(scores(search.match_range(index, vocab.FIRST_PUBLISHED, "1500", "1600", True, False)),
         brute.constant(vocab.FIRST_PUBLISHED, lambda t: "1500" <= t < "1600"))
    assert search.match_range(index, vocab.FIRST_PUBLISHED, "1700", "1600").count() == 0


def test_fuzzy_takes_best_variant(index, brute):
    got = scores(search.match_fuzzy(index, vocab.NAME, "lyrva", 2))
    expected = {}
    for term in {t for (f, _), vals in brute.values.items() if f == vocab.NAME for v in vals for t in v}:
        if levenshtein(term, "lyrva") <= 2:
            for i, s in brute.term(vocab.NAME, term).items():
                expected[i] = max(expected.get(i, 0.0), s)
    same(got, expected)
    same(scores(search.match_fuzzy(index, vocab.NAME, "lyrvo", 0)), scores(search.match_term(index, vocab.NAME, "lyrvo")))


def test_boolean_and_all_except(index):
    term = scores(search.match_term(index, vocab.NAME, "lyrvo"))
    desc = scores(search.match_any(index, vocab.DESCRIPTION, "staidreas"))
    both = scores(search.match_boolean(must=[search.match_term(index, vocab.NAME, "lyrvo")],
                                       should=[search.match_any(index, vocab.DESCRIPTION, "staidreas")]))
    same(both, {i: s + desc.get(i, 0.0) for i, s in term.items()})
    either = scores(search.match_boolean(should=[search.match_term(index, vocab.NAME, "lyrvo"),
                                                 search.match_any(index, vocab.DESCRIPTION, "staidreas")]))
    same(either, {i: term.get(i, 0.0) + desc.get(i, 0.0) for i in set(term) | set(desc)})
    minus = scores(search.match_boolean(must=[search.match_term(index, vocab.NAME, "lyrvo")],
                                        must_not=[search.match_any(index, vocab.DESCRIPTION, "staidreas")]))
    same(minus, {i: s for i, s in term.items() if i not in desc})
    assert search.match_boolean(must_not=[search.match_term(index, vocab.NAME, "lyrvo")]).count() == 0
    rest = set(scores(search.match_all_except(index, vocab.NAME, "lyrvo")))
    everyone = set(scores(search.match_all(index)))
    assert rest | set(term) == everyone and not rest & set(term)


def test_answers_agree_with_hit_counts(spark, folder):
    answers = reports.answer_search_requests(spark, folder)
    counts = reports.search_request_hit_counts(spark, folder)
    per_request = {r.request_id: r["count"] for r in answers.groupBy("request_id").count().collect()}
    for r in counts.collect():
        assert per_request.get(r.request_id, 0) == r.returned
        assert r.returned == min(r.total, 50)
    ranks = answers.groupBy("request_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert ranks.where("m != n").count() == 0
