"""Runs of repeated phrases on small made-up texts, against brute force."""

from __future__ import annotations

import random
import re

import pytest

from soundfield.llm import phrase_runs


def runs_by_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= 12)


@pytest.mark.parametrize("letters", ["ab", "abc", "a"])
def test_lyndon_words_are_the_longest(letters):
    rng = random.Random(5)
    for _ in range(200):
        text = [ord(c) for c in rng.choices(letters, k=rng.randint(1, 30))]
        longest = [max(j - i for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))) for i in range(len(text))]
        assert phrase_runs.lyndon_lengths(text) == longest


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "ha " * 12, "ha " * 11, "é x\vb " * 9, "a b " * 40_000]
    for i in range(300):
        text = []
        while len(text) < rng.choice([20, 60, 200]):
            phrase = rng.choices(["la", "La", "mi", "re", "tu sa", "vo\tel"][: rng.randint(2, 6)], k=rng.randint(1, 9))
            text += phrase * rng.choice([1, 1, 2, 3, 7])
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(9, texts[9], 0), (None, texts[10], None)]
    found = phrase_runs.phrase_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long").coalesce(2)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[10 if row["doc_id"] is None else row["doc_id"]] or "")
        runs = [(0, 80_000, 2)] if len(words) == 80_000 else runs_by_force(words)
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5 + "y " + "d e f " * 5), (2, "nothing twice")], "doc_id long, text string")
    first, second = phrase_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 15, 3, 5000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert phrase_runs.run_digests(docs.limit(0)).count() == 0
