import re
from collections import Counter

from llm_cases import ODD_TEXTS, documents, saved

from docfacts.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    ws = WORD.findall(text)
    grams = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    seen, inside = Counter(grams), set()
    for i, g in enumerate(grams):
        if seen[g] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def check(rows):
    for text, r in rows:
        want = by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r.base_failed == failed and not (failed and r.kept)


def test_measurements_match_a_plain_count(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = quality.quality_ledger(spark, sf001).collect()
    assert len(rows) == len(texts)
    check([(texts[r.doc_id], r) for r in rows])


def test_odd_texts_and_repeats(spark, tmp_path):
    phrase = "a b c d e f g h "
    texts = [*ODD_TEXTS, phrase * 2, phrase + "x " + phrase, "z " * 50, "a b c d e f g h i " * 3 + "\nq\nq\n q"]
    folder = saved(spark, tmp_path, list(enumerate(texts)))
    check([(texts[r.doc_id], r) for r in quality.quality_ledger(spark, folder).collect()])


def test_policies_and_ablation_use_the_stored_bits(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = documents(spark, [(1, good), (2, "few words"), (3, "again and " * 30), (4, None), (1, good)])
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [1, 1]
    assert quality.keep_good(docs).columns == docs.columns
    found = {r.rule: (r.failed, r.only_by_this) for r in quality.ablation(quality.ledger(docs), "base").collect()}
    assert found == {"too_few_words": (2, 2), "repeats_itself": (1, 1)}
    assert quality.ledger(docs.limit(0)).count() == 0
