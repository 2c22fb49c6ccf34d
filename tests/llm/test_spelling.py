"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm.spelling import letter_runs, near_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _made_up_words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "babababa", "éaaaaaa", "x" * 300, "x" * 301}
    while len(words) < count:
        words.add("".join(draw.choice("abcé") for _ in range(draw.randint(7, 10))))
    return sorted(words)


def test_index_finds_exactly_the_near_pairs():
    for seed, count in ((1, 8), (2, 64), (3, 65), (4, 400)):
        words = _made_up_words(count, seed)
        a, b = near_words(words)
        found = list(zip(a.tolist(), b.tolist()))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if _near(x, y)}


def _expected(counts: dict[str, int], ratio: int) -> set[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        close = [other for other in counts if _near(word, other)]
        best = min(close, key=lambda other: (-counts[other], other), default=None)
        near[word], forms[word] = len(close), best if best and counts[best] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


def test_variants_equal_brute_force(spark):
    draw = random.Random(9)
    occurrences = [word for word in _made_up_words(250, 5) for _ in range(draw.choice((1, 2, 3, 9, 40, 90)))]
    occurrences += ["kkkkkkkk"] * 2 + ["kkkkkkkl"] * 9 + ["kkkkkkml"] * 40  # a chain of forms
    draw.shuffle(occurrences)
    table = spark.createDataFrame([(word, 1) for word in [*occurrences, None, "short", "short"]], "word string, n int")
    rows = {tuple(row) for row in spelling_variants(table, ratio=3).collect()}
    assert rows == _expected({word: n for word, n in Counter(occurrences).items() if n > 1}, 3)
    assert any(form and root != form for _, form, root, *_ in rows)
    assert spelling_variants(table.limit(0)).count() == 0


def test_large_groups_are_cut_finer(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.spelling.GROUP_WORDS", 5)
    words = _made_up_words(150, 6)
    table = spark.createDataFrame([(word,) for word in words * 2], "word string")
    assert {tuple(row) for row in spelling_variants(table).collect()} == _expected(dict.fromkeys(words, 2), 10)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Château-THONREÉ 12345678 abcdefgHIJ'k shorts"), (2, None), (3, "")], "doc_id bigint, text string")
    assert sorted(row.word for row in letter_runs(docs).collect()) == ["abcdefghij", "château", "thonreÉ"]
