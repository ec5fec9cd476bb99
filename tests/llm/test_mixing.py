from collections import defaultdict

from llm_cases import documents, saved

from docfacts.llm import mixing


def targets_by_hand(sizes):
    """Share by weight, hold sources at twice their size, share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= over
    return target


def check(rows):
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size and len(r.shards) <= 2
    want = targets_by_hand(size)
    longest = max(r.size for r in rows)
    for s in size:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= longest / 2 + 1
    return taken


def test_targets_and_taken_words(spark, sf001):
    rows = mixing.source_mix(spark, sf001).collect()
    assert len(rows) == 1000
    check(rows)
    assert sorted(rows) == sorted(mixing.source_mix(spark, sf001).collect())


def test_uneven_sources(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    rows = [(i, "w " * (i % 7), "en", None if i % 50 == 0 else "big" if i % 3 else f"s{i % 5}") for i in range(600)]
    rows += [(1000, None, "en", "empty"), (1001, "long " * 300, "en", "big"), (1001, "long " * 300, "en", "big")]
    assert check(mixing.source_mix(spark, saved(spark, tmp_path, rows)).collect())["empty"] == 0


def test_mix_has_a_row_for_every_copy(spark, tmp_path):
    rows = [(i, "w " * (1 + i % 7), "en", f"s{i % 4}") for i in range(300)]
    docs = documents(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    planned = {r.doc_id: len(r.shards) for r in mixing.source_mix(spark, saved(spark, tmp_path, rows)).collect()}
    assert counts == {k: n for k, n in planned.items() if n}
    assert mixing.mix(docs.limit(0)).count() == 0
