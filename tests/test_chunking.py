import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from docfacts.operators import chunking
from docfacts.operators.chunking import chunk_text, text_pieces


def test_worked_examples():
    assert chunk_text(" \n") == []
    assert chunk_text(" abc ") == ["abc"]
    assert chunk_text("abcdefghijklmnopqrstuvwxy", 10, 3) == [
        "abcdefghij", "hijklmnopq", "opqrstuvwx", "vwxy"]
    assert chunk_text("a" * 11 + "\nbbb. " + "c" * 10, 20, 4) == ["a" * 11, "aaa\nbbb. " + "c" * 10]
    assert chunk_text("a" * 10 + "\n" + "b" * 14, 20, 4) == ["a" * 10 + "\n" + "b" * 9, "b" * 9]
    assert chunk_text("intro\nITEM 1. BUSINESS\nbody") == ["introITEM 1. BUSINESS\nbody"]
    assert chunk_text("intro\nITEM 1. BUSINESS\nbody", 20, 4) == [
        "intro", "ntroITEM 1. BUSINESS", "NESS\nbody"]


def test_headers():
    assert text_pieces("x\nItem 2.\nProperties\nbody") == ["x", "Item 2.\nProperties", "\nbody"]
    assert text_pieces("ITEM 1. AT START\nrest") == ["ITEM 1. AT START\nrest"]
    # The optional letter backtracks, so "1A - RISK" still reads as a header.
    assert text_pieces("a\nITEM 1A - RISK\nb") == ["a", "ITEM 1A - RISK", "\nb"]
    assert text_pieces("a\nITEM - RISK\nb") == ["a\nITEM - RISK\nb"]


def test_long_whitespace_run_gives_empty_chunk():
    out = chunk_text("a" * 15 + " " * 30 + "b", 20, 4)
    assert "" in out and all(len(c) <= 20 for c in out)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab. ,\nITEM1", max_size=400), st.integers(4, 60), st.integers(0, 30))
def test_chunk_laws(text, size, overlap):
    overlap = min(overlap, size // 2)
    out = chunk_text(text, size, overlap)
    assert all(len(c) <= size for c in out)
    assert all(c == c.strip() for c in out)
    if not text.strip():
        assert out == []


def test_spark_chunks_match_function_and_partitioning(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    a = chunking.chunk_documents(docs, ["doc_id"]).collect()
    b = chunking.chunk_documents(docs.repartition(7), ["doc_id"]).collect()
    assert sorted(a) == sorted(b)
    got = {}
    for r in a:
        got.setdefault(r.doc_id, []).append((r.chunk_id, r.text, r.char_start))
    table = pq.read_table(f"{sf001}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    for row in table:
        want = chunk_text(row["text"])
        have = sorted(got.get(row["doc_id"], []))
        assert [t for _, t, _ in have] == want
        assert [i for i, _, _ in have] == list(range(len(want)))
        starts = [sum(len(c) for c in want[:i]) for i in range(len(want))]
        assert [s for _, _, s in have] == starts


def test_native_split_sections_agree_with_chunker(spark, sf001):
    from docfacts.plans.corpus import FilingCorpus
    docs = FilingCorpus(spark, sf001).documents
    native = chunking.split_sections(docs, ["cik_norm"]).collect()
    by_doc = {}
    for r in native:
        by_doc.setdefault(r.cik_norm, []).append((r.piece_no, r.text))
    for d in docs.select("cik_norm", "text").collect():
        assert [t for _, t in sorted(by_doc.get(d.cik_norm, []))] == text_pieces(d.text)
