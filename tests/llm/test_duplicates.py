import random
from itertools import combinations

import numpy as np

from shelfgraph.llm import linking, line_dedup, near_dedup
from shelfgraph.llm.decontamination import benchmark_passages


def _groups(sets, percent):
    """Smallest member of each one's group, by comparing all pairs."""
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def _near_copies(n, length, seed):
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


def test_near_duplicates_against_all_pairs(make_docs):
    texts = [t for seed in range(6) for t in _near_copies(25, 60 + 20 * seed, seed)]
    texts += ["a b", "A B", "b a", "a b c d e f", "a b c d e f", "", "a b c d e F g"]
    sets = {}
    for i, text in enumerate(texts):
        w = text.lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    want = _groups(sets, 85)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(make_docs(*texts)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_shingle_sets_are_stored_for_candidates_alone(make_docs, monkeypatch):
    stored, stage = {}, near_dedup.stage

    def noted(df, name):
        table = stage(df, name)
        stored[name] = (table.count(), table.columns)
        return table

    monkeypatch.setattr(near_dedup, "stage", noted)
    near_dedup.near_duplicates(make_docs(*_near_copies(2, 400, 1), *(t for i in range(2, 9) for t in _near_copies(1, 400, i)))).collect()
    assert stored["signatures"] == (9, ["id", "source", "size", "same", "bands"])
    assert stored["sets"][0] == 2


def test_groups_of_more_than_one_block(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 8)
    rng = random.Random(3)
    # Four chains of sets, each set like its neighbours alone, and copies of one set with an item of their own.
    sets = {40 * c + i: set(range(1000 * c + 3 * i, 1000 * c + 3 * i + 60)) for c in range(4) for i in range(40)}
    sets |= {200 + i: {*range(5000, 5060), 6000 + i} for i in range(60)}
    ids = dict(zip(sets, rng.sample(range(1000), len(sets)), strict=True))
    sets = {ids[i]: s for i, s in sets.items()}
    members = spark.createDataFrame([(1, i) for i in sets], "bucket long, id long")
    items = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, items array<long>")
    got = {r.id: r.label for r in linking.link_groups(members, items, 85).collect()}
    assert {i: got.get(i, i) for i in sets} == _groups(sets, 85)


def test_work_grows_with_unlinked_sets_alone():
    items = np.concatenate([[*range(60), 100 + i] for i in range(3000)])
    pairs = linking.similar_pairs(items, np.arange(1, 3001) * 61, 85)
    assert len(pairs) == 1 and len(pairs[0][1]) == 2999


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {(r.id, r.label) for r in linking.connected_components(edges).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_lines(make_docs):
    line = "the quick brown fox jumps over the lazy dog while the small grey cat sleeps under an old wooden table all day long"
    near = line.replace("sleeps", "sleepz")
    docs = make_docs(f"{line}\nfirst own line", f"second own line\n  {near}", near, f"{line}\n\nthird")
    got = {(r.doc_id, r.line_no): (r.first_id, r.first_line_no, r.kept) for r in line_dedup.line_groups(docs).collect()}
    assert got[0, 0] == (0, 0, True)
    assert got[1, 1] == got[2, 0] == got[3, 0] == (0, 0, False)
    assert len(got) == 7 and sum(k for *_, k in got.values()) == 4
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {0: f"{line}\nfirst own line", 1: "second own line", 3: "\nthird"}


def test_lines_that_differ_late_in_long_words(make_docs):
    # Made-up addresses, keys and sentences that begin alike.
    texts = ["https://example.org/recipes/bread", "https://example.org/news/elections", "key=0123456789abcdef5e1f00d5", "key=0123456789ab99c0ffee7712",
             "ខ្ញុំចូលចិត្តអានសៀវភៅនៅពេលល្ងាច", "ខ្ញុំចូលចិត្តធ្វើម្ហូបជាមួយម្តាយ"]
    assert all(r.kept for r in line_dedup.line_groups(make_docs(*texts)).collect())


def test_lines_with_one_letter_changed(make_docs):
    words = "every morning the baker opens his small shop before sunrise and sells warm bread to people walking towards the station".split()
    for n in (10, 13, 16, 20):
        line = " ".join(words[:n])
        changed = [line[:i] + "#" + line[i + 1 :] for i in range(len(line))]
        assert sum(r.kept for r in line_dedup.line_groups(make_docs(line, *changed)).collect()) == 1


def test_benchmark_passages(spark, make_docs):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    item = [word() for _ in range(40)]
    changed = [word() if i % 9 == 4 else w for i, w in enumerate(item)]
    other = [word() for _ in range(50)]
    docs = make_docs(" ".join(other + item), " ".join(changed).upper(), " ".join(other), " ".join(other + item[:8] + other))
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start, r.length, r.n_equal) for r in benchmark_passages(docs, items).collect()}
    assert got == {(0, 1, 50, 40, 40), (1, 1, 0, 40, sum(a == b for a, b in zip(item, changed)))}


def test_short_unspaced_and_much_changed_benchmark_items(spark, make_docs):
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**6)}"
    item = [word() for _ in range(16)]
    changes = [range(3, 16, 4), *(rng.sample(range(16), 4) for _ in range(150))]
    changed = [" ".join(word() if i in change else w for i, w in enumerate(item)) for change in changes]
    docs = make_docs("so Who wrote the Iliad? nobody knows", "who wrote the iliad", "他说水在几度会结冰呢", "水会结冰", *changed)
    items = spark.createDataFrame([(1, "who wrote the Iliad?"), (2, "水在几度会结冰"), (3, " ".join(item))], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.start, r.length, r.n_equal) for r in benchmark_passages(docs, items).collect()}
    assert got == {(0, 1, 1, 4, 4), (2, 2, 2, 7, 7)} | {(4 + i, 3, 0, 16, 12) for i in range(len(changes))}
