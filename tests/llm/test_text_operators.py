"""Each operator against a plain version on small texts, with NULL, empty and repeated rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.bpe import TreeEncoder, encode_texts, read_vocabulary
from shoplens.llm.decontaminate import find_test_passages, remove_test_passages
from shoplens.llm.quality import judge_quality
from shoplens.llm.secrets import credential_candidates, find_secrets, mask_secrets
from shoplens.llm.token_counts import count_section_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


def _docs(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    items = [" ".join(rng.choice("abcde") for _ in range(n)) for n in (12, 9, 3, 14, 0)] + [None]
    texts = [" ".join(rng.choice("ABcde,") for _ in range(rng.randrange(0, 80))) for _ in range(60)] + [None, "", items[0], items[0], "é " + items[3] + " ü"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_test_passages(_docs(spark, texts), tests).orderBy("doc_id").collect()
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, names = set(), set()
        for name, item in enumerate(items):
            phrase = (item or "").split()
            size = min(10, len(phrase))
            windows = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        assert (row.leaks.n_words, row.leaks.n_hit, set(row.leaks["items"])) == (len(words), len(hit), names)
    assert remove_test_passages(_docs(spark, texts), tests).where(F.col("doc_id") == len(texts) - 1).first().text == "é  ü"


def test_tree_encoding_equals_plain_encoding(spark):
    encoder = TreeEncoder(read_vocabulary(), part=8)
    rng = random.Random(2)
    pieces = ["a", "the", " ", "  ", "\n", "é", "'s", "'", "22", "...", "漢", "🙂", "\t", " x", "　"]
    for _ in range(500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(90)))
        ids = encoder.encode(text)
        assert ids.tolist() == encoder.encoding.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text
    rows = encode_texts(_docs(spark, [None, "", "word " * 9000, "word " * 9000]), decode=True).orderBy("doc_id").collect()
    assert [r.tokens.n_tokens for r in rows[:2]] == [0, 0]
    assert rows[2].tokens == rows[3].tokens and rows[2].tokens.decoded == ("word " * 9000).encode()


def test_quality_counts_equal_plain_counts(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "b ", "é ", "\n", "# ", "a b c ", "\n\n"]) for _ in range(rng.randrange(200))) for _ in range(50)] + [None, "", "\n"]
    for row in judge_quality(_docs(spark, texts)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(words), sum(map(len, words)), text.count("#"))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def _prose(rng, lang_words, n):
    """Made-up prose: half common words, half invented ones."""
    return " ".join(rng.choice(lang_words) if rng.random() < 0.5 else "".join(rng.choice("aeinrst") for _ in range(7)) for _ in range(n))


def test_copied_junk_does_not_move_the_reference(spark):
    rng = random.Random(3)
    clean = [_prose(rng, "the of and to in a is that for it".split(), 150) for _ in range(150)]
    # A table made up for the test, in exact copies and in copies that differ by a word.
    cells = [f"| {rng.randrange(10**9)} |" for _ in range(100)]
    near = [" ".join([*cells[:i], "changed", *cells[i + 1 :]]) for i in range(100)]
    rows = judge_quality(_docs(spark, clean + [" ".join(cells)] * 400 + near)).orderBy("doc_id").collect()
    assert [r.quality.kept for r in rows] == [True] * 150 + [False] * 500


def test_every_language_is_judged_by_its_own_texts(spark):
    rng = random.Random(5)
    # Prose and a table made up for the test.
    russian = [_prose(rng, "и в не на что он с как это по".split(), 150).translate(str.maketrans("aeinrst", "аеинрст")) for _ in range(120)]
    english = [_prose(rng, "the of and to in a is that for it".split(), 150) for _ in range(120)]
    table = " ".join(f"| {rng.randrange(10**9)} |" for _ in range(100))
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, "ru") for t in russian] + [(t, "en") for t in english] + [(table, "ru"), (russian[0] + " и", "bg"), (russian[1] + " и", None)])]
    kept = [r.quality.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).orderBy("doc_id").collect()]
    assert kept == [True] * 240 + [False, True, True]


def test_short_junk_is_rejected(spark):
    rng = random.Random(6)
    common = "the of and to in a is that for it".split()
    clean = [_prose(rng, common, n) for n in [150] * 120 + [70] * 20]
    # Tables of invented words, made up for the test.
    tables = [" | ".join(_prose(rng, [""], 80).split()[:35]) for _ in range(5)]
    rows = judge_quality(_docs(spark, clean + tables)).orderBy("doc_id").collect()
    assert all(50 <= r.quality.n_words < 100 and not r.quality.base_failed for r in rows[120:])
    assert [r.quality.kept for r in rows] == [True] * 140 + [False] * 5


def test_copied_credentials_are_examples(spark):
    # Credentials made up for the test.
    live, copied = "AKIA" + "Z9" * 8, "password = 'example0example'"
    texts = [f"é {live} end", *[f"use {copied} here"] * 6, None, ""]
    docs = _docs(spark, texts, [f"owner{i}" for i in range(len(texts))])
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in found[0]] == [("access", 2, 22, True)]
    assert [(s.kind, s.n_owners, s.live) for s in found[3]] == [("assign", 6, False)]
    assert found[7] == found[8] == []
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert (masked[0].text, masked[0].n_chars) == ("é [SECRET] end", 14)
    assert [masked[i].text for i in range(1, 9)] == texts[1:]


def test_paths_are_no_credentials():
    for path in ("org/blog/2023/05/How-to-Train-Models", "src/main/java/com/acme/Http2ConnectionFactory"):
        assert credential_candidates(f"see {path} there") == []
    # Random keys made up for the test.
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["aB3" + "".join(rng.choice(letters) for _ in range(37)) for _ in range(500)]
    assert all(len(credential_candidates(f"{path}{key}")) == 1 for key in keys for path in ("", "src/main/java/com/acme/connection/factory/"))


@pytest.mark.parametrize("rule", ["start", "end", "share"])
def test_sections_share_out_all_tokens(spark, rule):
    texts = [None, "", "one two\n\nthree 🙂 four\n", "\n"]
    rows = count_section_tokens(_docs(spark, texts), rule=rule).orderBy("doc_id").collect()
    for row in rows:
        assert np.isclose(sum(s.n_tokens for s in row.token_counts.sections), row.token_counts.n_tokens)
    assert [len(r.token_counts.sections) for r in rows] == [0, 0, 4, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    tests = spark.createDataFrame([], "item_id long, text string")
    results = [find_test_passages(docs, tests), judge_quality(docs), find_secrets(docs), mask_secrets(docs), encode_texts(docs), count_section_tokens(docs)]
    assert [r.count() for r in results] == [0] * len(results)
    assert find_test_passages(_docs(spark, ["a b"]), tests).first().leaks.n_hit == 0


def test_long_white_space_is_encoded():
    encoder = TreeEncoder(read_vocabulary())
    space, letter = encoder.encode(" ")[0], encoder.encode(" a").tolist()
    assert encoder.encode("b" + " " * 3_000_000 + "a").tolist()[1:] == [space] * 2_999_999 + letter
    for text in (" " * 30_000 + "a b", "a" + "\n" * 20_000, "x" + "\u3000 \t" * 9_000 + "\n1" + " " * 12_000 + ". "):
        assert encoder.encode(text).tolist() == encoder.encoding.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)).decode() == text


def test_large_benchmarks_are_searched_in_portions(spark, monkeypatch):
    items = [(str(i), " ".join(f"{word}{i}" for word in "abcdefghijkl")) for i in range(12)]
    docs = _docs(spark, [f"x {items[i][1]} y {items[i - 1][1]} z" for i in range(12)])
    tests = spark.createDataFrame(items, "item_id string, text string")
    whole = find_test_passages(docs, tests).orderBy("doc_id").collect()
    monkeypatch.setattr("shoplens.llm.decontaminate.PORTION_BYTES", 100)
    assert find_test_passages(docs, tests).orderBy("doc_id").collect() == whole
    assert {(r.leaks.n_words, r.leaks.n_hit, len(r.leaks["items"])) for r in whole} == {(27, 24, 2)}
