from llm_cases import ODD_TEXTS, saved

from docfacts.llm import language


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf001).collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [truth[r.doc_id] == r.lang_pred for r in rows if r.held_out]
    assert len(held) > 200 and sum(held) / len(held) > 0.97


def test_odd_texts(spark, tmp_path):
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS)]
    rows = [(i, t, None, "s") for i, t, _ in rows] + [(100 + i, "the cat and the dog", "en", "s") for i in range(9)]
    got = {r.doc_id: r for r in language.document_languages(spark, saved(spark, tmp_path, rows)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_nothing_labelled(spark, tmp_path):
    got = language.document_languages(spark, saved(spark, tmp_path, [(1, "some text", None, "s")])).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Some words, and others: öäü \U0001f600 x " * 50
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "PIECE", 100)
    assert (language.gram_counts(text) == whole).all()


def test_symbols_beyond_the_basic_plane_are_no_letters():
    assert not language.gram_counts("\U0001f600 \U0001f680 12").any()
    assert language.gram_counts("\U00010400").any()  # a Deseret letter
