"""Each stage of the corpus pipeline on its own rows, odd ones among them."""

import random

import pytest

import corpus_pipeline as pipeline
from shelfgraph import storage

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row_key string, id string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "of", "and", "to")) if i % 3 == 0 else f"w{rng.randrange(10**5)}" for i in range(words))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A function that stores documents (id, text) with more columns, and returns them read back."""
    def store(*rows):
        path = str(tmp_path_factory.mktemp("docs"))
        full = [(key, text, "en", "s", len(text or ""), "x", "y") for key, text in rows]
        spark.createDataFrame(full, COLUMNS).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("folder"))
    spark.createDataFrame([(1, prose(1, 40)), (2, "the")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(frame, docs):
    assert frame.columns == docs.columns and frame.dtypes == docs.dtypes
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_quality(spark, table, folder):
    good = prose(5)
    docs = table((1, good), (None, good), (2, "short"), (3, None), (4, ""), (2, good), (5, "# $ % " * 40))
    assert kept(pipeline.good_quality(spark, docs, folder), docs) == [(1, good), (2, good), (None, good)]


def test_lines(spark, table, folder):
    a, b, c = prose(1, 12), prose(2, 12), prose(3, 12)
    docs = table((1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (None, f"{c}\nown"), (3, f"{a}\n{b}"), (3, f"{a}\n{b}"), (4, None))
    left = kept(pipeline.new_lines(spark, docs, folder), docs)
    assert sorted("\n".join(text for _, text in left).split("\n")) == sorted([a, b, c, "own"])
    assert all(r.n_chars == len(r.text) for r in pipeline.new_lines(spark, docs, folder).collect())


def test_near_duplicates(spark, table, folder):
    one, other = prose(7, 90), prose(8)
    docs = table((1, one), (2, one + " end"), (None, one), (3, other), (3, other), (4, None), (5, None))
    left = kept(pipeline.one_of_each(spark, docs, folder), docs)
    assert len(left) == 4 and {text for _, text in left} >= {other, None}


def test_benchmark(spark, table, folder):
    item, clean = prose(1, 40), prose(9)
    docs = table((1, f"{clean} {item}"), (2, clean), (None, item), (None, clean), (3, None))
    assert kept(pipeline.without_benchmark(spark, docs, folder), docs) == sorted([(2, clean), (None, clean), (3, None)], key=str)


def test_packing_and_empty_tables(spark, table, folder):
    docs = table((1, prose(1)), (None, prose(2)), (3, None))
    pieces = pipeline.packed(spark, docs, folder).collect()
    assert len(pieces) == 3 and len({r.sequence_id for r in pieces}) == 1
    assert all(len(r.ids) == r.length for r in pieces)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_finished_steps_leave_no_tables(spark, table, folder):
    def staged():
        return {name.split("-run-")[0]: name for name in storage.list_dirs(spark, f"{storage.work_root(spark)}/shelfgraph")
                if "-run-" in name and name not in before}

    docs = table((1, prose(1)), (2, prose(1) + " end"), (3, prose(2)), (4, f"{prose(3)}\n{prose(1)}"))
    for function, left in ((pipeline.new_lines, {"dropped", "membership"}), (pipeline.one_of_each, {"gone", "membership"})):
        before = set(storage.list_dirs(spark, f"{storage.work_root(spark)}/shelfgraph"))
        assert function(spark, docs, folder).count() and set(staged()) == left


def test_deletes_only_own_folders(spark, tmp_path):
    with pytest.raises(KeyError):
        storage.delete_run_dir(spark, str(tmp_path))
    assert tmp_path.exists()
