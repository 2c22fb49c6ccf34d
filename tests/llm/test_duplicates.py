"""Repeated passages, repeated lines and similar documents against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from tillroll.llm import line_dedup, passage_dedup, similarity_join

WORD = re.compile("[^\x20\x09-\x0D]+")


def _made_up_words(seed: int, count: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdeé", k=source.randint(2, 8))) for _ in range(count))


def _passages(rows, depth):
    texts = [(text or "").encode() for _, text in rows]
    times = Counter(text[k:k + depth] for text in texts for k in range(len(text) - depth + 1))
    found = []
    for (doc_id, _), text in zip(rows, texts):
        covered = bytearray(len(text))
        for k in range(len(text) - depth + 1):
            if times[text[k:k + depth]] > 1:
                covered[k:k + depth] = b"\1" * depth
        kept = bytes(byte for byte, gone in zip(text, covered) if not gone)
        found.append((doc_id, len(text), sum(covered), len(re.findall(b"\1+", covered)), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("hot", [20_000, 1])
def test_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(passage_dedup, "HOT_GROUPS", hot)
    p, q, words = _made_up_words(1, 80), _made_up_words(2, 45), _made_up_words
    texts = [words(3, 50) + p + words(4, 30), p, p[5:] + q + words(5, 20) + q, None, "", "a" * 199, "a" * 200, "b" * 201, "c" * 5000,
             "xy" * 400, words(6, 3) + q + p[:230], "dup " * 100, "dup " * 100, p[:200], p[1:199], words(7, 400)]
    rows = [*enumerate(texts), (None, p + q), (11, "dup " * 100)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, doc int")
    assert sorted(map(tuple, passage_dedup.passage_digests(docs).collect()), key=str) == _passages(rows, 200)
    changed = passage_dedup.remove_repeated_passages(docs)
    assert changed.columns == docs.columns and changed.where("doc_id = 15").first()["text"] == texts[15]
    assert changed.count() == len(rows) and passage_dedup.passage_digests(docs.limit(0)).count() == 0


def _lines(rows, least):
    seen, kept = set(), {}
    for doc_id, text in sorted({row for row in rows if row[1] is not None}, key=lambda row: (row[0] is not None, row[0] or 0)):
        lines = text.split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(filled) - least + 1):
            run = tuple(lines[n] for n in filled[k:k + least])
            if run in seen:
                gone.update(filled[k:k + least])
            seen.add(run)
        kept[doc_id, text] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return sorted(((doc_id, kept.get((doc_id, text))) for doc_id, text in rows), key=str)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_lines(spark, least):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\n\nc\ny"), (2, "x\na\nb\n\nc\ny"), (3, None), (4, ""), (5, "a\na\na\na"), (6, "c\nb"),
            (None, "a\nb\nc"), (7, "\n\n\n"), (8, "y"), (11, "a\r\n\r\nq\r\n\r\n\u3000\r\na\r\n\r\n"), (9, "\n".join(map(str, range(2000)))), (10, "\n".join(map(str, range(1500))))]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id bigint, text string, removed string")
    changed = line_dedup.remove_repeated_lines(docs, least)
    assert sorted(((r.doc_id, r.text) for r in changed.collect()), key=str) == _lines(rows, least)
    assert changed.columns[:3] == docs.columns and line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0
    assert "Python" not in changed._jdf.queryExecution().toString() and "Arrow" not in changed._jdf.queryExecution().toString()


def _longest_runs(rows):
    docs = {doc_id: [line for line in (text or "").split("\n") if line.strip()] for doc_id, text in rows}
    places = defaultdict(list)
    for doc_id, lines in sorted(docs.items()):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                places[tuple(lines[start:end])].append(doc_id)
    found = {}
    for doc_id, lines in docs.items():
        longest = [max((end - start for end in range(start + 1, len(lines) + 1) if len(places[tuple(lines[start:end])]) > 1), default=0)
                   for start in range(len(lines))]
        found[doc_id] = []
        for start, length in enumerate(longest):
            if length and (start == 0 or longest[start - 1] <= length):
                copies = places[tuple(lines[start:start + length])]
                found[doc_id].append((start, length, len(copies), copies[0]))
    return found


def test_longest_repeated_runs(spark, tmp_path):
    source = random.Random(3)
    shared = source.choices("abcdefgh", k=40)
    rows = [(100, None), (101, "\n \n"), (102, "only here")]
    for doc_id in range(30):
        start = source.randrange(30)
        rows.append((doc_id, "\n".join([*source.choices("abcxyz", k=source.randrange(4)), "", *shared[start:start + source.randrange(12)],
                                        f"own {doc_id}", *"a" * source.randrange(6)])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    changed = line_dedup.documents_without_repeated_lines(spark, str(tmp_path)).collect()
    assert {r.doc_id: [tuple(run) for run in r.repeated_runs] for r in changed} == _longest_runs(rows)
    assert sorted(((r.doc_id, r.text) for r in changed), key=str) == _lines(rows, 1)
    assert line_dedup.longest_repeated_runs(docs.where("doc_id > 100")).count() == 0


def test_listing_runs_splits_the_texts_into_lines_once(spark, monkeypatch):
    split, into_lines = [], line_dedup._lines
    monkeypatch.setattr(line_dedup, "_lines", lambda docs: split.append(docs) or into_lines(docs))
    rows = [(1, "a\nb\nc"), (2, "x\na\nb"), (2, "x\na\nb"), (3, "only here"), (3, "only here")]
    changed = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), list_runs=True)
    found = sorted((r.doc_id, r.text, [tuple(run) for run in r.repeated_runs]) for r in changed.collect())
    assert found == [(1, "a\nb\nc", [(0, 2, 2, 1)]), (2, "x", [(1, 2, 2, 1)]), (2, "x", [(1, 2, 2, 1)]), (3, "only here", []), (3, "only here", [])]
    assert len(split) == 1


def _linked(rows, length, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[k:k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set()))
    links = defaultdict(set)
    for a, own in enumerate(sets):
        for b in range(a):
            if own and sets[b] and 100 * len(own & sets[b]) >= percent * len(own | sets[b]):
                links[a].add(b)
                links[b].add(a)
    found = []
    for k, (doc_id, _) in enumerate(rows):
        reached, ahead = {k}, [k]
        while ahead:
            new = links[ahead.pop()] - reached
            reached |= new
            ahead += new
        found.append((doc_id, len(sets[k]), min((rows[n][0] for n in reached if rows[n][0] is not None), default=None)))
    return sorted(found, key=str)


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, monkeypatch, length, percent):
    # Small groups, so that one is dealt into parts.
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 2000)
    source, base = random.Random(9), _made_up_words(8, 120).split()
    near = []
    for _ in range(60):
        words = list(base)
        for _ in range(source.randint(0, 8)):
            words[source.randrange(len(words))] = "new"
        near.append(" ".join(words))
    texts = [*near, *(_made_up_words(20 + k, 60) for k in range(20)), None, "", " ", "a b", "A b", "a", "a b c", "a b c", near[3].upper()]
    rows = [*enumerate(texts), (None, near[0]), (None, None), (5, near[5])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, component int")
    assert sorted(map(tuple, similarity_join.link_similar(docs, length, percent).collect()), key=str) == _linked(rows, length, percent)
    kept = {row.doc_id for row in similarity_join.near_duplicates(docs, length, percent).collect()}
    assert kept == {component if words else doc_id for doc_id, words, component in _linked(rows, length, percent)} | {None}
    assert similarity_join.link_similar(docs.limit(0)).count() == 0


def test_searches_grow_with_a_group_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 2000)

    def searches(sets, apart):
        members = spark.range(sets).selectExpr(
            "id AS doc", "id AS same", "100L AS size", "7L AS group", f"{sets // 10}L AS parts", f"pmod(xxhash64(id), {sets // 10}) AS part",
            f"if(id < {apart}, id, {sets}L) AS known")
        within, across = similarity_join._within_parts(members), similarity_join._across_parts(members)
        return [found.selectExpr("coalesce(sum(size(searches)), 0)").first()[0] for found in (within, across)]

    small, large = searches(1000, 0), searches(8000, 0)
    assert large[0] < 10 * small[0] and small[1] == large[1] == 0
    # Three sets apart from the template meet every part once.
    assert searches(1000, 3)[1] <= 1000 + 3 * 100


def test_one_row_of_each_kind_stays(spark):
    text, other, third = (_made_up_words(seed, 40) for seed in (50, 51, 52))
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, third), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, doc string")
    for given in (docs, docs.distinct()):
        kept = similarity_join.near_duplicates(given)
        stays = [(1, text), (2, other), (None, third), (4, ""), *[(3, None)] * given.where("doc_id = 3").count()]
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(stays, key=str)
