"""Text scores against a context tree built decision by decision, and sums over all words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import context_tree

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(lang: str, word: bytes, position: int) -> list:
    """The contexts of one byte, from none to the whole beginning of the word."""
    before = (b"\0\0 " + word)[:position + 3]
    return [None] + [(lang, size, before[len(before) - size:]) for size in range(4)] + ([(lang, 4, word[:position])] if position > 2 else [])


def _decisions(splits, lang: str, word: bytes):
    for position, byte in enumerate(word + b"\0"):
        for split in splits[:, byte][splits[:, byte] > 0].tolist():
            yield [(context, split) for context in _path(lang, word, position)], int(byte >= split)


def _model(counts: Counter):
    letters = Counter(byte for _, word in counts for byte in word.encode() + b"\0")
    splits = context_tree.balanced_splits(np.array([letters[byte] for byte in range(256)]))
    seen, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for (lang, word), n in counts.items():
        for path, bit in _decisions(splits, lang, word.encode()):
            for upper, lower in zip(path, path[1:]):
                children[upper].add(lower)
            for node in path:
                seen[node][bit] += n

    def estimate(node):
        a, b = seen[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weighted = {}
    def weigh(node):
        if node not in weighted:
            below = sum(weigh(child) for child in children[node]) if node in children else None
            own = estimate(node)
            weighted[node] = own if below is None else max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        return weighted[node]

    def score(lang: str, word: str) -> float:
        total = 0.0
        for path, bit in _decisions(splits, lang, word.encode()):
            likely = None
            for node in reversed(path):
                a, b = seen[node]
                own = ((b if bit else a) + .5) / (a + b + 1)
                if likely is None:
                    likely = own
                else:
                    share = math.exp(estimate(node) - math.log(2) - weigh(node))
                    likely = share * own + (1 - share) * likely
            total += math.log10(likely)
        return total
    return score


def test_questions_tell_all_bytes_apart():
    for uses in (np.zeros(256), np.arange(256) ** 3, np.eye(256)[7] * 1000):
        answers = {tuple((byte >= split) for split in row if split) for byte, row in enumerate(context_tree.balanced_splits(uses).T)}
        assert len(answers) == 256


@pytest.mark.parametrize("common", [2, 1 << 19])
def test_scores_equal_a_tree_built_step_by_step(spark, monkeypatch, common):
    monkeypatch.setattr(context_tree, "COMMON_WORDS", common)
    monkeypatch.setattr(context_tree, "BLOCK_WORDS", 7)
    draw = random.Random(8)
    # Made-up texts.
    texts = [" ".join(draw.choice(["the", "The", "then", "thenceé", "a", "ab\x01", "ab", "therefore", "日本語", "x" * 40])
                      for _ in range(draw.randrange(12))) for _ in range(40)] + [None, "", " \n\t", "unseen word"]
    rows = [(k // 2, text, k % 4 == 3, ("en", "fr", None)[k % 3]) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held boolean, lang string").withColumn("score", F.lit("x"))
    tokens = [[*re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"] for text in texts]
    counts = Counter(word for (_, _, held, _), own in zip(rows, tokens) if not held for word in own)
    by_lang = Counter((lang, word) for (_, _, held, lang), own in zip(rows, tokens) if not held for word in own)
    every = Counter({(lang, word): by_lang[lang, word] for (*_, lang), own in zip(rows, tokens) for word in own})
    score, total = _model(every), sum(counts.values())

    def share(lang):
        return math.log10((by_lang[lang, "\n"] + 1 / context_tree.LANGUAGES) / (counts["\n"] + 1))

    want = [(doc_id, held, len(own), sum(counts[word] > 0 for word in own), total,
             sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own), share(lang) + sum(score(lang, word) for word in own))
            for (doc_id, _, held, lang), own in zip(rows, tokens)]
    got = [tuple(row) for row in context_tree.score_texts(docs, F.col("held")).collect()]
    key = lambda row: (*row[:5], round(row[5], 6), round(row[6], 6))
    for found, expected in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        assert found[:5] == expected[:5] and found[5:] == pytest.approx(expected[5:])
    assert context_tree.score_texts(docs.limit(0), F.col("held")).count() == 0
