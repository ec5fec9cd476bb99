"""Alignment against a plain version over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from llm_cases import ODD_TEXTS, documents

from docfacts.llm import token_links as tl
from docfacts.llm.pieces import default_model

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    one, two = tokenizers.Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=default_model())
    one.encode_special_tokens = True
    raw = {i: t for t, i in tl.byte_vocabulary(VOCABULARY).items()}
    size = lambda i: 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode())

    def groups(text):
        if not text or "▁" in text:
            return []
        sides = [(one.encode(" " + text, add_special_tokens=False).ids, lambda i: len(raw[i])), (two.encode(text), size)]
        ends = [dict(zip(np.cumsum([n(i) for i in ids]).tolist(), range(1, len(ids) + 1))) for ids, n in sides]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        return [(sides[0][0][a:c], sides[1][0][b:d]) for (a, b), (c, d) in zip(cuts, cuts[1:])]

    def rows(table):
        found = [(i, groups(t)) for i, t in table]
        links = [Counter((a, b) for x, y in g for a in x for b in y) for _, g in found]
        held = Counter(pair for n in links for pair in n)
        best = {}
        for (a, _), n in held.items():
            best[a] = max(best.get(a, 0), n)
        for (i, g), n in zip(found, links):
            text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
            yield (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), n.total(),
                   sum(k for p, k in n.items() if held[p] == best[p[0]]), sum(k * held[p] for p, k in n.items()),
                   hashlib.sha256(text.encode()).hexdigest() if text else "")
    return rows


def found(df):
    return sorted(map(str, (tuple(r) for r in tl.token_links(df).collect())))


def odd_rows():
    rng = random.Random(4)
    parts = ["the ", " ", "\n", "don't", "naïve", "中国", "😀", "=====", "1234", "<|endoftext|>", "<s>", "\t\t", "Straße", "a", "\r\n"]
    rows = [(100 + i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(150)]
    return [*enumerate(ODD_TEXTS), *rows, rows[0], (None, "no id"), (98, "a ▁ mark"), (99, " " * 5000 + "x" + "-=" * 3000)]


def test_odd_rows_match_the_plain_version(spark, plain):
    docs = documents(spark, odd_rows())
    assert found(docs) == sorted(map(str, plain(odd_rows())))
    assert found(docs.limit(0)) == []


def test_rare_pairs_and_blocks_give_the_same(spark, plain, monkeypatch):
    monkeypatch.setattr(tl, "COMMON", 50)
    monkeypatch.setattr(tl, "BLOCK", 300)
    rng, words = random.Random(5), "it is the same old story about don't-ever Ünïcode 12345 again".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([5, 400])))) for i in range(40)]
    assert found(documents(spark, rows)) == sorted(map(str, plain(rows)))


def test_corpus_matches_the_plain_version(spark, plain, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(str(tuple(r)) for r in tl.document_token_links(spark, sf0001).collect()) == sorted(map(str, plain(rows)))


def test_common_ends():
    rng = np.random.default_rng(6)
    for n, m in [(0, 5), (1, 1), (3, 900), (5000, 4000), (4000, 20), (2000, 90_000)]:
        one, two = (np.unique(rng.integers(0, 100_000, k)) for k in (n, m))
        a, b = tl.common_ends(one, two)
        assert one[a].tolist() == two[b].tolist() == np.intersect1d(one, two).tolist()


def test_white_space_of_any_length():
    aligner = tl.Aligner(VOCABULARY, tl.byte_vocabulary(VOCABULARY), default_model())
    numbers = next(aligner.profile([" " * 1_100_000 + "x"]))
    assert numbers[0] > 1 and numbers[1] > 1_100_000 // 16
