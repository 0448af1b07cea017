"""Spelling suggestions against a comparison with every term."""

import random

from shelfgraph.operators import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparison_with_every_term(spark):
    chance = random.Random(4)
    letters = "abcdeü"

    def changed(word):
        for _ in range(chance.randint(1, 3)):
            at = chance.randrange(len(word) + 1)
            word = word[:at] + chance.choice(["", chance.choice(letters)]) + word[at + chance.randint(0, 1):]
        return word or "a"

    terms = {"".join(chance.choice(letters) for _ in range(n)): chance.randint(1, 3) for n in (1, 2, 3, 5, 8, 15, 16, 17, 30) for _ in range(25)}
    asked = {changed(chance.choice(list(terms))) for _ in range(250)} | {"zzzzzzzzz", "q"}
    requests = spark.createDataFrame([("f", w.upper() + " " + w) for w in asked] + [("other", "abc"), (None, "abc"), ("f", None)], "field string, query string")
    stats = spark.createDataFrame([("f", t, n) for t, n in terms.items()], "field string, term string, df long")
    found = spelling.suggest_spellings(requests, stats, spark.createDataFrame([("f",)], "field string"))
    expected = []
    for word in asked - set(terms):
        best = min(((distance(word, t), -n, t) for t, n in terms.items()), default=None)
        expected.append(("f", word, 1, *((best[2], best[0], -best[1]) if best[0] <= 2 else (None,) * 3)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_pairs_of_all_words(spark, data_dir):
    from shelfgraph.plans import folder as reports

    plan = reports.suggest_spellings(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_keys_of_terms_are_not_broadcast(spark, data_dir):
    from shelfgraph.plans import folder as reports

    plan = reports.suggest_spellings(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan
