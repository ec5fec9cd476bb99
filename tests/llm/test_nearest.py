import numpy as np

from docfacts.llm import nearest

VECTORS = "vec_id bigint, embedding array<float>, score string"


def by_hand(rows, k=20, every=20):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for n in np.flatnonzero(ids % every == 0):
        score = (x * x[n]).sum(axis=1)
        order = [m for m in np.lexsort((ids, -score)) if m != n][:k]
        out[int(ids[n])] = [(int(ids[m]), float(score[m])) for m in order]
    return out


def found(df, **options):
    out = {}
    for r in nearest.nearest(df, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_on_the_embeddings(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    want, got = by_hand([(r.vec_id, r.embedding) for r in df.collect()]), found(df)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9


def test_all_cells_give_the_exact_answer(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=7).tolist() if i % 3 else [1.0] * 7) for i in range(300)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    want, got = by_hand(rows), found(df, share=1.0)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q], strict=True))


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [3.0, 1.0]), (7, []), (8, [1.0]), (20, [1.0, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    assert found(df) == {0: [(6, 5.0), (20, 3.0)], 20: [(6, 4.0), (0, 3.0)]}
    assert found(df.limit(0)) == {}
