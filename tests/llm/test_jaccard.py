"""Groups by word shingles against comparing all pairs, over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickframe.llm import jaccard


def _set(text, words=3):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def _brute(texts, percent):
    sets = [_set(t) for t in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in texts:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def _near_copies(seed, n=160):
    """Texts of 1 to 400 words, many of them copies with some words changed."""
    pick = random.Random(seed)
    texts = [None, "", " \t", "one", "ONE", "two words", "a b c", "a b c a b c", "É b c", "é b c"]
    while len(texts) < n:
        if len(texts) > 12 and pick.random() < 0.7:
            words = (pick.choice(texts) or "x").split() or ["y"]
            for _ in range(pick.choice([0, 1, 1, 2, 3, 5])):
                words[pick.randrange(len(words))] = f"w{pick.randrange(500)}"
            if pick.random() < 0.3:
                words = words[:max(1, len(words) - pick.randrange(9))]
        else:
            words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([5, 11, 12, 13, 20, 40, 60, 150, 400]))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_equal_comparing_all(spark, percent):
    texts = _near_copies(percent)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in jaccard.groups(docs, percent=percent).collect())
    want = _brute(texts, percent)
    assert found == want and 20 < len({g for _, _, g in want}) < len(texts) - 20


def test_linked_sets_always_share_a_tile():
    pick = np.random.default_rng(5)
    for size in [*range(10, 40), 95, 140, 400, 3000]:
        for _ in range(20):
            base = np.unique(pick.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            change = jaccard.differing(len(base), 90)
            drop = pick.integers(0, change + 1)
            other = np.concatenate([base[drop:], pick.integers(0, 1 << 63, change - drop, dtype=np.uint64)])
            other = np.unique(other)
            both = len(np.intersect1d(base, other))
            if 100 * both >= 90 * (len(base) + len(other) - both) and len(base) != both:
                assert len(np.intersect1d(jaccard.keys(base), jaccard.keys(other)))


def test_sets_crowded_into_one_range_share_a_tile():
    low = np.arange(1, 13, dtype=np.uint64)
    assert len(np.intersect1d(jaccard.keys(low), jaccard.keys(low[1:])))


def test_long_near_copies_are_linked(spark):
    pick = random.Random(8)
    words = [f"w{pick.randrange(5000)}" for _ in range(1050)]
    texts = [" ".join(words[:n]) for n in (1050, 1015, 960, 930)] + [" ".join(words[:700] + words[:330])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard.groups(docs).collect()) == _brute(texts, 90)


def test_odd_rows(spark):
    rows = [(3, "a b c d", "x"), (3, "a b c d", "x"), (None, "a b c d", "y"), (1, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").selectExpr("*", "1 as node", "2 as sum")
    found = [tuple(r) for r in jaccard.groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (1, 0, 1), (None, 0, None)], key=str)
    assert jaccard.groups(docs.limit(0)).count() == 0
