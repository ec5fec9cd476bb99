import re

from llm_cases import ODD_TEXTS, documents

from docfacts.llm import passages

LONG = " ".join(f"w{i}" for i in range(60))
BLOCK = "\n".join(f"shared line number {i} of the passage" for i in range(12))


def own(i, n=6):
    return "\n".join(f"document {i} has its own line {k}" for k in range(n))


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_shared_passages_stay_once(spark):
    rows = [(i, f"{own(i)}\n{LONG}\n{own(-i)}") for i in range(1, 5)] + [(i, f"{own(i, i)}\n{BLOCK}\n{own(-i, 3)}") for i in range(11, 15)]
    got = texts(passages.drop_repeated_passages(documents(spark, rows)))
    assert got[1] == rows[0][1] and got[11] == rows[4][1]
    for i in (2, 3, 4):
        assert got[i] == f"{own(i)}\n{own(-i)}"
    for i in (12, 13, 14):
        assert got[i] == f"{own(i, i)}\n{own(-i, 3)}"


def test_short_passages_go_whole(spark):
    for n in (2, 3, 5, 8):
        shared = "\n".join(BLOCK.split("\n")[:n // 2] + [""] + BLOCK.split("\n")[n // 2:n])
        rows = [(i, f"{own(i, i)}\n{shared}\n{own(-i, 3)}") for i in range(1, 5)]
        got = texts(passages.drop_repeated_passages(documents(spark, rows)))
        assert got == {1: rows[0][1]} | {i: f"{own(i, i)}\n{own(-i, 3)}" for i in (2, 3, 4)}


def said(letters):
    """A text with one line of six words for each letter."""
    return "\n".join(f"{x} is what this line says" for x in letters)


def test_repeats_within_a_text(spark):
    rows = [(1, said("aaa")), (2, said("bbbb")), (3, said("cdecd")), (4, said("1f")), (5, said("f2")), (6, said("gggggg"))]
    assert texts(passages.drop_repeated_passages(documents(spark, rows))) == {
        1: said("aaa"), 2: said("bb"), 3: said("cde"), 4: said("1f"), 5: said("f2"), 6: said("gg")}


def test_parts_of_different_places_joined_anew_stay(spark):
    rows = [(1, said("abx")), (2, said("ybc")), (3, said("abc")), (4, said("zabcz")), (5, said("klmnx")), (6, said("ynopq")), (7, said("klmnopq"))]
    got = texts(passages.drop_repeated_passages(documents(spark, rows)))
    # The fourth text holds the whole third one; the last is made of two passages with lines of their own.
    assert got == {1: said("abx"), 2: said("ybc"), 3: said("abc"), 4: said("zz"), 5: said("klmnx"), 6: said("ynopq")}


def test_long_line_at_the_end_of_a_passage(spark):
    rows = [(i, f"{own(i)}\na short line\n{LONG}\n{own(-i)}") for i in range(1, 4)]
    assert texts(passages.drop_repeated_passages(documents(spark, rows))) == {1: rows[0][1]} | {i: f"{own(i)}\n{own(-i)}" for i in (2, 3)}


def test_few_words_are_no_passage(spark):
    rows = [(i, f"{own(i)}\nYes\nNo\n{own(-i)}") for i in range(1, 4)]
    assert texts(passages.drop_repeated_passages(documents(spark, rows))) == dict(rows)


def test_clean_odd_and_repeated_rows_stay(spark):
    rows = [*enumerate(t for t in ODD_TEXTS), (50, own(50)), (50, own(50)), (None, own(50)), (51, own(51) + "\n\nshort line\n")]
    docs = documents(spark, rows)
    out = passages.drop_repeated_passages(docs)
    assert out.columns == docs.columns and sorted(map(str, (r[:2] for r in out.collect()))) == sorted(
        map(str, (r[:2] for r in docs.collect())))
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, own(1)), (2, f"{own(1)}\n{own(2)}"), (2, own(3, 12))]
    out = passages.drop_repeated_passages(documents(spark, rows))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, own(1)), (2, own(2)), (2, own(3, 12))]


def test_whole_copies_go(spark):
    assert set(texts(passages.drop_repeated_passages(documents(spark, [(2, LONG), (1, LONG), (3, "x")])))) == {1, 3}


def expected(docs):
    """The lines that go from each text, by comparing every pair and every three of lines in turn."""
    seen, want = {}, {}
    for doc, text in sorted(docs.items()):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
        n_words = {i: len(re.findall(r"[^ \t-\r]+", lines[i])) for i in filled}

        def elsewhere(a, b, doc=doc, lines=lines, apart=True):
            where, start, end = seen.setdefault("\n".join(lines[a:b + 1]), (doc, a, b))
            return where != doc or a > (end if apart else start)

        gone = {i for i in filled if n_words[i] >= 50 and elsewhere(i, i)}
        pairs = [elsewhere(a, b) for a, b in zip(filled, filled[1:])]
        threes = [elsewhere(a, b, apart=False) for a, b in zip(filled, filled[2:])]
        k = 0
        while k < len(pairs):
            end = k
            while end < len(pairs) and pairs[end] and (end == k or threes[end - 1]):
                end += 1
            if end > k:
                shared = (k > 0 and pairs[k - 1]) + (end < len(pairs) and pairs[end])
                if end - k + 1 - shared >= 2 and sum(n_words[i] for i in filled[k:end + 1]) >= 10:
                    gone |= set(range(filled[k], filled[end] + 1))
            k = max(end, k + 1)
        want[doc] = gone
    return want


def test_corpus_matches_plain_search(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = {doc: (sum(i - 1 not in gone for i in gone), "\n".join(x for i, x in enumerate(docs[doc].split("\n")) if i not in gone))
            for doc, gone in expected(docs).items()}
    got = {r.doc_id: (r.n_removed, r.text) for r in passages.cleaned_documents(spark, sf001).collect()}
    assert got == want and sum(n for n, _ in want.values()) > 0
