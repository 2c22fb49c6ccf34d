"""Quality rules, nearest neighbours, page text and chat records."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tillroll.llm import chat_format, neighbours, quality
from tillroll.llm.html_text import extract_text, page_text

WORD = re.compile("[^\x20\x09-\x0D]+")


def _counts(text):
    words, seen, repeated_lines, covered = WORD.findall(text or ""), set(), 0, set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated_lines, len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_counts(spark):
    texts = [None, "", " \n ", "a", "é ü |x| <b>", "a b c\na b c\n\na b c ", "one two three four five six seven eight " * 5, "w " * 9,
             " ".join(map(str, range(5000))), "x" * 50_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a"), (3, "a")], "doc_id bigint, text string")
    rows = quality.assess(docs, None).collect()
    want = [(doc_id, *_counts(text)) for doc_id, text in [*enumerate(texts), (None, "a"), (3, "a")]]
    assert sorted((tuple(row)[:7] for row in rows), key=str) == sorted(want, key=str)
    assert all(row.kept != row.base_failed for row in rows) and quality.keep_good(docs, None).columns == docs.columns


def test_classifier_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 2 = 1"))
    judged = quality.assess(docs, model).where("NOT base_failed").join(labels.where("doc_id % 2 = 0 AND quality IS NOT NULL"), "doc_id")
    shares = {row["quality"]: row["share"] for row in judged.groupBy("quality").agg({"kept": "count", "probability": "avg"})
              .withColumnRenamed("avg(probability)", "share").collect()}
    right = judged.where("kept = (quality = 1)").count() / judged.count()
    assert right > 0.98 and shares[1] > 0.9 > 0.1 > shares[0]
    assert quality.train(docs, labels.where("quality = 1")) is None
    again = quality.train(docs.union(docs), labels.where("doc_id % 2 = 1"))
    assert np.array_equal(again.weights, model.weights)


def test_neighbours_meet_recall_and_leave_out_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 256)
    random = np.random.default_rng(2)
    centres = random.standard_normal((8, 16))
    vectors = (centres[random.integers(0, 8, 3000)] + 0.4 * random.standard_normal((3000, 16))).tolist()
    vectors[40:70] = [vectors[40]] * 30
    vectors[100:104] = [None, [0.0] * 16, [float("nan"), *vectors[5][1:]], [None, *vectors[6][1:]]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    matrix = np.array([own if k not in range(100, 104) else [np.nan] * 16 for k, own in enumerate(vectors)])
    for candidates, least in ((100_000, 1.0), (1200, 0.9)):
        rows, hits, total = {}, 0, 0
        for row in neighbours.nearest(table, "vec_id % 20 = 0", 10, candidates).collect():
            rows.setdefault(row.query_id, {})[row["rank"]] = row
        assert set(rows) == set(range(0, 3000, 20)) - {100}
        for query, found in rows.items():
            scores = np.round(matrix @ matrix[query], 9)
            scores[query] = np.nan
            best = np.lexsort((np.arange(3000), -np.nan_to_num(scores, nan=-1e9)))[:10].tolist()
            assert sorted(found) == list(range(1, 11))
            hits, total = hits + len({row.vec_id for row in found.values()} & set(best)), total + 10
            assert all(abs(row.score - matrix[query] @ matrix[row.vec_id]) < 1e-9 for row in found.values())
        assert hits / total >= least
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_one_short_vector_changes_no_other_result(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 8)).tolist()
    first = spark.range(60).orderBy(F.xxhash64("id")).first()["id"]
    short = [[1.0] if k == first else own for k, own in enumerate(vectors)]
    found = [tuple(row) for row in neighbours.nearest(spark.createDataFrame(list(enumerate(short)), "vec_id bigint, embedding array<double>"), "true", 3).collect()]
    assert len(found) == 59 * 3 and all(first not in (query, other) for query, _, other, _ in found)


def test_neighbours_meet_recall_on_tables_far_larger_than_the_least_candidates(spark, tmp_path):
    random = np.random.default_rng(3)
    scattered = random.standard_normal((40_000, 32))
    parquet.write_table(pa.table({"vec_id": np.arange(40_000), "embedding": list(scattered)}), tmp_path / "vectors.parquet")
    table = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = {(row.query_id, row.vec_id) for row in neighbours.nearest(table, "vec_id % 399 = 0", 10, 300).collect()}
    asked = np.arange(0, 40_000, 399)
    scores = scattered[asked] @ scattered.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = {(int(k), int(n)) for k, own in zip(asked, np.argsort(-scores, axis=1)[:, :10]) for n in own}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


@pytest.mark.parametrize("page,text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b<br>c", "a\n\nb\nc"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>N<tr><td>apple<td>1</table>", "Name   N\napple  1"),
    ("<head><title>t</title></head><script>'</p>'</script><div hidden>no</div>yes<!-- no -->", "yes"),
    ("<div style='display:none'>a<div>b</div></div>c", "c"), ("<pre>a\n   b</pre>", "a\n   b"), ("<b>" * 30_000 + "deep", "deep"), ("a < b <", "a < b <"),
    ("<p class=\"a\"\">He said \"yes\" <b>now</b>", 'He said "yes" now'), ("<a title='x > y' href=b=\">c</a>", "c"),
])
def test_page_text(page, text):
    assert page_text(page) == text


def test_pages_may_be_null(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (None, None, "<p>x", 2)], "page_id bigint, url string, html string, text int")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", ""), (None, None, "x")]


def test_chats(spark):
    # A made-up chat: the results come late and in the wrong order.
    calls = [("c1", "add", '{"b": 2, "a": 1}'), ("c2", "add", '{"a": "x"}'), ("c3", "other", "no json")]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 7, "tool", "late", None, "c1"),
            (1, 2, "user", "more }", None, None), (1, 3, "tool", "early", None, "c2"), (1, 4, "tool", "lost", None, "c9"), (None, 0, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, "
                                     "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    schema = {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}
    found = chat_format.format_chats(messages, {"add": schema}).collect()
    ordered = sorted((row for row in found if row.conv_id), key=lambda row: (row.place, row.step, row.turn))
    records = [json.loads(row.record) for row in ordered]
    assert [record["content"] for record in records] == ["hi", "", "late", "early", "more }", "lost"]
    assert '{"arguments":{"a":1,"b":2},"id":"c1","name":"add"}' in ordered[1].record
    assert [row.problem for row in ordered] == [None, "arguments.a: not of type integer", None, None, None, "no call asked for this result"]
    assert len(found) == len(rows)


@pytest.mark.parametrize("page, text", [
    ("<table><tr><td><h1>Title</h1><p>One.</p><p>Two.</p><ul><li>a</li><li>b</li></ul></td></tr></table>", "Title\n\nOne.\n\nTwo.\n\n- a\n- b"),
    ("<head><title>t</title><a>link</a> text", "link text"),
    ("<head><title>t</title> text", "text"),
    ("a<br><br>b<br>c", "a\n\nb\nc"),
    ("<table><tr><td rowspan=2>A<td>bb<tr><td>c<tr><td colspan='2'>wide one<td>e</table>", "A  bb\n   c\nwide one  e"),
    ("<p>x<svg><title>no</title><text>hi</text><text>you</text></svg> <select><option>1<option selected>2</select> y", "x hi you 2 y"),
    ("<select><option>1<option>2</select>", "1"),
])
def test_layout_as_a_reader_sees_it(page, text):
    assert page_text(page) == text
