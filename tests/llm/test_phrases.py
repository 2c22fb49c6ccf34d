"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[k:k + n])) for n in range(1, 5) for k in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    found = []
    for (lang, words), a in frequent.items():
        if any(other == lang and len(longer) > len(words) and 100 * b >= 80 * a
               and any(longer[k:k + len(words)] == words for k in range(len(longer))) for (other, longer), b in frequent.items()):
            continue
        score, _, left, right = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                                     counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase, -a, left, right, totals[lang], -score))
    return ranked


def test_collocations_equal_brute_force(spark):
    draw = random.Random(3)
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\x1c ", "\xa0"]
    # Made-up texts of few words, so that phrases repeat.
    rows = [(k // 2, "".join(draw.choice("A a b É é the The ofthe of".split()) + draw.choice(marks) for _ in range(draw.randrange(90))),
             draw.choice(["en", "fr", None])) for k in range(60)]
    rows += [(None, "a b a b a b a b", "en"), (7, None, "en"), (8, "", None), (9, " , ", "xx"), (10, "new york city " * 40, "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS f", "'x' AS phrase")
    for least, top in ((3, 2000), (30, 5), (300, 5)):
        got = sorted(tuple(row) for row in collocations(docs, least, top).repartition(3).collect())
        assert got == _expected(rows, least, top)
    assert collocations(docs.limit(0)).count() == 0
