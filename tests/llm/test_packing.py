from collections import Counter

from llm_cases import ODD_TEXTS, documents

from docfacts.llm import packing


def check(rows, capacity, texts):
    for r in rows:
        assert r.n_words == sum(m.n_words for m in r.members) <= capacity
        assert max(Counter(m.source for m in r.members).values()) <= packing.PER_SOURCE
        copies = Counter(" ".join(texts[m.doc_id].lower().split(" ")) for m in r.members)
        assert max(copies.values()) == 1
    assert len({r.bin_id for r in rows}) == len(rows)


def test_every_word_is_packed_once(spark):
    rows = [(i, " ".join(f"w{i}.{k}" for k in range(i * 7 % 90 + 1)), "en", f"s{i % 3 and i % 7}") for i in range(400)]
    rows += [(1000 + i, "Same text" if i % 2 else "same TEXT", "en", f"c{i}") for i in range(20)]
    packed = packing.pack(documents(spark, rows), capacity=40).collect()
    texts = {r[0]: r[1] for r in rows}
    check(packed, 40, texts)
    assert Counter(w for r in packed for w in r.text.split()) == Counter(w for t in texts.values() for w in t.split())
    words = sum(r.n_words for r in packed)
    assert words / (40 * len(packed)) > 0.9


def test_long_texts_are_cut_between_words(spark):
    text = " \n one two\t\tthree  four\nfive six seven "
    docs = documents(spark, [(1, text), *[(10 + i, t) for i, t in enumerate(ODD_TEXTS)]])
    from pyspark.sql import functions as F
    pieces = docs.filter("doc_id = 1").select(packing.pieces_of(F.col("text"), F.lit(7), 3).alias("p")).first().p
    assert "".join(pieces) == text and [len(p.split()) for p in pieces] == [3, 3, 1]
    packed = packing.pack(docs, capacity=3).collect()
    assert {m.doc_id for r in packed for m in r.members} == {1} | {10 + i for i, t in enumerate(ODD_TEXTS) if t and t.strip()}
    assert packing.pack(docs.limit(0)).count() == 0


def test_tightest_compatible_bin_is_taken():
    pieces = [(8, "a", 1), (7, "b", 2), (2, "c", 1), (2, "d", 3), (1, "b", 4), (1, "e", 5)]
    assert packing.best_fit(pieces, 10) == [0, 1, 1, 0, 1, 2]


def test_the_order_of_rows_does_not_matter(spark):
    rows = [(i % 90, "word " * (1 + i % 13), "en", f"s{i % 3}") for i in range(300)]
    one, two = (sorted(map(repr, packing.pack(documents(spark, r), capacity=40).collect())) for r in (rows, rows[::-1]))
    assert one == two
