"""The encoder against the sentencepiece library, which joins one pair at a time."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from llm_cases import ODD_TEXTS, documents, saved

from docfacts.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


MODEL = pieces.PieceModel(pieces.default_model())


def ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n▁=-aeinorst中é😀<>0x"), st.characters(codec="utf-8")), max_size=60)))
def test_any_text_gives_the_ids_of_the_library(library, texts):
    assert [ids(i) for i in MODEL.encode(texts)] == library.encode(texts)


def test_long_runs_and_blocks(library, monkeypatch):
    rng = random.Random(2)
    texts = ["x" * 30_000, " " * 10_001, "=-" * 4_000 + "=", "".join(rng.choices("etaoin", k=20_000)), "", "a"]
    assert [ids(i) for i in MODEL.encode(texts)] == library.encode(texts)
    monkeypatch.setattr(pieces, "BLOCK", 50)
    texts = ["".join(rng.choices(["the ", " ", "end.\n", "of", "中 "], k=400)) for _ in range(20)]
    assert [ids(i) for i in MODEL.encode(texts)] == library.encode(texts)
    cut = list(pieces.blocks(texts[0], 50))
    assert "".join(cut) == texts[0] and len(cut) > 10


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(3)
    for _ in range(3000):
        some = [rng.randrange(rng.choice([4, 260, 32_000])) for _ in range(rng.randrange(7))]
        assert MODEL.decode(np.array(some, "<u4").tobytes()) == library.decode(some)


def test_tables_keep_every_row(spark, library, tmp_path):
    rows = [*enumerate(ODD_TEXTS), (3, "one"), (None, "again"), (50, "two  spaces\r\n\tand ▁ marks ")]
    docs = documents(spark, rows)
    coded = pieces.encode_documents(docs)
    want = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in rows]
    assert sorted(map(str, ((r.doc_id, r.ids) for r in coded.collect()))) == sorted(map(str, want))
    back = [(i, (t or "").replace("▁", " ")) for i, t in rows]
    assert sorted(map(str, map(tuple, pieces.decode_documents(coded).collect()))) == sorted(map(str, back))
    assert pieces.encode_documents(docs.limit(0)).count() == 0

    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    got = [tuple(r) for r in pieces.document_pieces(spark, saved(spark, tmp_path, rows)).collect()]
    assert sorted(map(str, got)) == sorted(str((
        i, len(w), sha(np.array(w, "<u4").tobytes()), sha(b.encode()))) for (i, w), (_, b) in zip(want, back))
