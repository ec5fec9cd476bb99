"""The search against a plain comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docfacts.llm import hard_negatives as hn

ROWS = "vec_id bigint, embedding array<float>, label int, rank string"


def by_hand(rows, every, moved=False):
    kept = {}
    for i, v, label in sorted(rows, key=lambda r: (str(r[0]), str(r[2]), r[1] or [])):
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            label = (label + 1) % 10 if moved and i % 7 == 0 else label
            kept.setdefault(i, (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]))
    out = set()
    for a, (label, q) in kept.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(q, v)) for i, (_, v) in kept.items() if i != a and len(v) == len(q)}
        first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in first if kept[i][0] == label][:5]:
            fits = [i for i in first if kept[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_odd_rows_ties_and_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-3, 4, 12).astype(float).tolist(), int(rng.integers(3))) for i in range(300)]  # many ties
    rows += [(i, rng.normal(0, 0.2, 5).tolist(), int(rng.integers(2))) for i in range(300, 360)]  # other lengths
    rows += [(i, [1.0] * 12, 1) for i in range(400, 440)] + [rows[0], rows[4]]
    rows += [(500, None, 1), (504, [None] * 12, 1), (508, [float("nan")] * 12, 1), (512, [float("inf")] + [0.0] * 11, 1),
             (516, [1.0] * 12, None), (None, [1.0] * 12, 1), (520, [], 1), (524, [], 2), (528, [], 1), (532, [0.0] * 12, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], ROWS)
    got = [tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 4 == 0).collect()]
    assert set(got) == by_hand(rows, 4) and len(got) == len(set(got)) > 100
    assert hn.hard_negatives(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_embeddings_match_all_pairs(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = [tuple(r) for r in hn.embedding_negatives(spark, folder).collect()]
        assert set(got) == by_hand(rows, 100, moved=True) and len(got) == len(set(got)) > 0
