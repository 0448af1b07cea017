"""Every document job gives a row for each odd row, and none for an empty table."""

import os

import pytest

from shelfgraph.llm import (decontamination, licenses, line_dedup, near_dedup, packing, perplexity, quality_rules,
                            toxicity)


def _vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


JOBS = {
    "near": near_dedup.near_duplicates,
    "quality": quality_rules.quality_verdicts,
    "licenses": licenses.license_mentions,
    "toxicity": lambda d: toxicity.toxicity_scores(d, d.select("doc_id", "label")),
    "perplexity": lambda d: perplexity.perplexity_verdicts(d, d.select("doc_id")),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_row_per_row(odd_docs, name):
    assert JOBS[name](odd_docs).count() == odd_docs.count()
    assert JOBS[name](odd_docs.limit(0)).count() == 0


def test_other_jobs(odd_docs):
    assert line_dedup.line_groups(odd_docs).count() == 8
    assert line_dedup.line_groups(odd_docs.limit(0)).count() == 0
    left = line_dedup.drop_repeated_lines(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r.text for r in left.collect()} >= {"one", "two words", "no id at all"}
    assert packing.pack_documents(odd_docs, _vocabulary()).select("doc_id", "piece").distinct().count() > odd_docs.count() - 3
    assert packing.pack_documents(odd_docs.limit(0), _vocabulary()).count() == 0
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    found = decontamination.benchmark_passages(odd_docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 3), (4, 4), (4, 5), (5, 4), (5, 5), (6, 6), (8, 8), (9, 9)}
    assert decontamination.benchmark_passages(odd_docs, items.limit(0)).count() == 0
