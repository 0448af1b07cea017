"""Alignment of two vocabularies against a plain Python version that uses other tokenizer code."""

import hashlib
import os
from collections import Counter

import pytest

from shelfgraph.llm import alignment

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "Größe, naïve café 😀 数据处理", "a  b\tc\n\n d ", " leading", "x",
         "<|endoftext|> and </s> are plain here", "odd ▁ sign", "tokenization of unbelievable words " * 30, None, "", " ", "\0nul"]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    return (lambda: alignment.byte_level_encoder(os.path.join(folder, "byte_bpe_50k.json")),
            lambda: alignment.piece_encoder(os.path.join(folder, "piece_bpe_32k.model")))


def plain_version(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    assert isinstance(one.decoder, decoders.ByteLevel)

    def tokens(text):
        a = [(i, bytes(table[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
             for i in two.encode(text) for p in [two.id_to_piece(i)]]
        spelt = (" " + text).encode()
        return (a, b) if text and all(b"".join(t for _, t in side) == spelt for side in (a, b)) else ([], [])

    def ends(side):
        at = 0
        for i, token in side:
            at += len(token)
            yield at, i

    links, rows = {}, []
    for key, text in docs:
        a, b = tokens(text or "")
        b_ends = dict(ends(b))
        links[key] = [(i, b_ends[at]) for at, i in ends(a) if at in b_ends]
        groups, starts = [], (0, 0)
        shared = sorted(set(dict(ends(a))) & set(b_ends))
        for end in shared:
            sides = [",".join(str(i) for at, i in ends(side) if starts[0] < at <= end) for side in (a, b)]
            groups.append("|".join(sides))
            starts = (end, end)
        rows.append((key, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    count = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (_, second), n in count.items():
        most[second] = max(most[second], n)
    return sorted((key, n_a, n_b, n_groups, len(links[key]), sum(count[p] == most[p[1]] for p in links[key]),
                   sum(count[p] for p in links[key]), digest) for key, n_a, n_b, n_groups, digest in rows)


@pytest.mark.parametrize("frequent", [1 / 2**19, 0.01, 2.0])
def test_equals_plain_version(spark, make_docs, encoders, monkeypatch, frequent):
    """Whether a pair is looked up in the tasks or joined makes no difference."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    found = alignment.align_vocabularies(make_docs(*TEXTS), *encoders)
    assert sorted(map(tuple, found.collect())) == plain_version(list(enumerate(TEXTS)))


def test_odd_rows(odd_docs, encoders):
    found = alignment.align_vocabularies(odd_docs, *encoders).collect()
    assert len(found) == odd_docs.count()
    copies = {tuple(r)[1:] for r in found if r.doc_id in (4, 5)}
    assert len(copies) == 1 and copies.pop()[0] == 2
    assert alignment.align_vocabularies(odd_docs.limit(0), *encoders).count() == 0
