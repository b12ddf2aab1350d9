import random
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import repeated_passages
from shoplens.llm.repeated_passages import long_factors, longest_matches, remove_repeated_passages


def _brute(texts, window):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("common", "block"), [(256, 500_000), (256, 300), (2, 500_000)])
def test_rest_equals_brute_force(spark, monkeypatch, common, block):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "BLOCK_WORDS", block)
    rng = random.Random(common + block)

    def prose(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    passages = [prose(n) for n in (19, 20, 21, 22, 30, 60, 400)]
    texts = [None, "", " \n", "x " * 60, "x " * 19, "x " * 20, "Été a b " * 30]
    for _ in range(60):
        text = prose(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a = rng.randrange(max(1, len(passage) - 25))
            text += passage[a : a + rng.randrange(15, 90)] + prose(rng.randrange(12))
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, place int").repartition(4)
    found = {r.doc_id: tuple(r.out) for r in remove_repeated_passages(docs, window=20, out_col="out").collect()}
    assert [found[i] for i in range(len(texts))] == _brute(texts, 20)


def test_empty_table_and_short_windows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(docs, window=5)


def test_factors_end_with_their_piece():
    words = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5, 2, 3, 4], np.uint64)
    longest = longest_matches(words, np.array([6] * 6 + [11] * 5 + [14] * 3), 3)
    assert longest.tolist() == [5, 4, 3, 0, 0, 0, 5, 4, 3, 0, 0, 3, 0, 0]
    assert long_factors(longest, 3).tolist() == [[0, 5], [6, 11], [11, 14]]
