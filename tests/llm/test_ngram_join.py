import random

import numpy as np
import pytest

from shoplens.llm.ngram_join import class_keys, drop_similar, near_sketches, overlap_counts, parity_sketches, similar_groups


def _sets(texts, size):
    out = []
    for text in texts:
        words = (text or "").lower().split()
        out.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))})
    return out


def _components(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "x"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 20, 60, 300]))]
        for _ in range(rng.randrange(1, 7)):
            near = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                near[rng.randrange(len(near))] = f"v{rng.randrange(9999)}"
            texts.append(" ".join(near))
    docs = spark.createDataFrame([(i, t, "text") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    sets = _sets(texts, 4)
    found = {r.doc_id: r for r in similar_groups(docs, ngram=4, percent=percent).collect()}
    assert [found[i].component_id for i in range(len(texts))] == _components(sets, percent)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (7, None, "d"), (7, None, "d"), (9, "other words here", "e"), (None, "alone", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    kept = sorted(map(tuple, drop_similar(docs).collect()), key=str)
    assert kept == sorted([(2, text, "b"), (7, None, "d"), (7, None, "d"), (9, "other words here", "e"), (None, "alone", "f")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).count() == 0
    assert drop_similar(docs).count() == 0


@pytest.mark.parametrize("size", [1, 7, 30, 400, 6000])
def test_linked_sets_share_a_key(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        other = np.concatenate([one[rng.integers(0, size // 9 + 1) :], rng.integers(0, 2**63, size // 11, dtype=np.uint64)])
        both = len(np.intersect1d(one, other))
        if both and both / (len(one) + len(other) - both) >= 0.8 and len(other) + len(one) > 2 * both:
            keys, bounds = class_keys(np.concatenate([np.sort(one), np.sort(other)]), np.array([0, size, size + len(other)]), 0.8)
            assert set(keys[: bounds[1]].tolist()) & set(keys[bounds[1] :].tolist())


def test_overlaps_over_several_column_slices():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in (0, 5, 40, 80, 80)]
    assert overlap_counts(sets, columns=7).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_sketches_keep_every_linked_pair():
    """Pairs right at the threshold, of equal and different sizes, among unrelated sets."""
    rng = np.random.default_rng(5)
    linked = dropped = 0
    for size in (1, 4, 9, 90, 255, 257, 300, 1030, 5000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        shorter = base[: -(-size * 4 // 5)]
        changed = np.concatenate((base[: -(-size * 8 // 9)], rng.integers(0, 1 << 63, size - -(-size * 8 // 9), np.uint64)))
        other = rng.integers(0, 1 << 63, size, np.uint64)
        for partner in (base, shorter, changed, other):
            sets = [base, partner]
            packed, ends = parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            sketches = [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            near = near_sketches(sketches, np.array([len(x) for x in sets]), 80)
            both = len(np.intersect1d(*sets))
            if 100 * both >= 80 * (len(base) + len(partner) - both):
                linked += 1
                assert near.all()
            else:
                dropped += not near.any()
    assert linked >= 27 and dropped >= 8
