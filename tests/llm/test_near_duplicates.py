import random
import re
from collections import defaultdict

import numpy as np
from llm_cases import ODD_TEXTS, documents

from docfacts.llm import near_duplicates as nd

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def groups_by_hand(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent, by = list(range(len(sets))), defaultdict(list)

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for k, (_, s) in enumerate(sets):
        shared = defaultdict(int)
        for g in s:
            for j in by[g]:
                shared[j] += 1
            by[g].append(k)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j][1]) - n):
                parent[root(k)] = root(j)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[root(k)] = min(least.get(root(k), i), i)
    return sorted((i, len(s), least[root(k)]) for k, (i, s) in enumerate(sets))


def found(df):
    return sorted(tuple(r) for r in nd.near_duplicate_groups(df).collect())


def test_corpus_groups_match_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(docs) == groups_by_hand(rows)


def edited_copies(seed=3):
    """Made-up texts of many lengths with copies near the threshold, and a passage that many share."""
    rng, rows = random.Random(seed), []
    passage = [f"p{i}" for i in range(40)]
    for _ in range(90):
        base = [f"v{rng.randrange(10**6)}" for _ in range(rng.choice([3, 5, 6, 8, 9, 12, 13, 14, 15, 16, 17, 18, 20, 27, 30, 52, 60, 110, 400]))]
        if rng.random() < 0.3:
            base = passage + base
        for _ in range(rng.randrange(1, 7)):
            ws = list(base)
            for _ in range(rng.randrange(0, 2 + len(ws) // 25)):
                at = rng.randrange(len(ws))
                ws[at:at + rng.choice([0, 1])] = [f"e{rng.randrange(10**6)}"]
            rows.append(" ".join(ws[rng.choice([0, 0, 1, 2]):]))
    return list(enumerate(rows))


def test_edited_copies_and_odd_rows(spark):
    rows = edited_copies() + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(1003, "one"), (1100, "ONE"), (2000, "ONE two"), (2001, "one\ttwo")]
    assert found(documents(spark, rows)) == groups_by_hand(rows)
    assert found(documents(spark, []).limit(0)) == []


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(4000):
        n = int(rng.integers(4, 300))
        common = rng.integers(0, 2**64, n, np.uint64)
        apart = int(rng.integers(0, n // 4 + 1))
        left = int(rng.integers(0, apart + 1))
        a = np.unique(np.concatenate([common, rng.integers(0, 2**64, left, np.uint64)]))
        b = np.unique(np.concatenate([common, rng.integers(0, 2**64, apart - left, np.uint64)]))
        assert np.intersect1d(nd.join_keys(a), nd.join_keys(b)).size


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [(3, text), (2, text + " x"), (2, text + " x"), (9, "other"), (None, None), (10, "")])
    out = nd.keep_one_of_each(docs)
    assert out.columns == docs.columns and sorted(str(r.doc_id) for r in out.collect()) == ["10", "2", "9", "None"]


def test_copies_without_an_id_go(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [(3, text), (None, text), (None, "another text"), (None, "another text"), (4, "third"), (4, text)])
    assert sorted((str(r.doc_id), r.text) for r in nd.keep_one_of_each(docs).collect()) == [
        ("3", text), ("4", "third"), ("None", "another text")]


def test_many_links_between_two_groups_count_as_one(spark, monkeypatch):
    given, connect = [], nd.connected_components

    def counted(links):
        given.append(links.count())
        return connect(links)
    monkeypatch.setattr(nd, "connected_components", counted)
    found = spark.createDataFrame([(i, i // 10 * 10) for i in range(30)], "node long, component long")
    links = spark.createDataFrame([(a, b) for a in range(10) for b in range(10, 20)] + [(40, 25), (50, 51)], "a long, b long")
    merged = {r.node: r.component for r in nd._merged(found, links).collect()}
    assert given == [3]
    assert merged == {i: 0 if i < 20 else 20 for i in range(30)} | {40: 20, 50: 50, 51: 50}
