"""The sale-date rule against a plain-Python reading of the same text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.dates import sale_date

ISO_PREFIX = re.compile(r"\d{4}-\d{2}-\d{2}(?:[ T]|$)", re.ASCII)


def python_sale_date(text):
    """The rule, one value at a time: trimmed text starting with a real yyyy-mm-dd date."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    if not ISO_PREFIX.match(trimmed):
        return None
    try:
        return dt.date(int(trimmed[0:4]), int(trimmed[5:7]), int(trimmed[8:10]))
    except ValueError:
        return None


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
date_like = st.builds(lambda y, m, d, sep, tail: f"{y:04d}-{m}-{d}{sep}{tail}",
                      st.integers(1, 9999), two, two, st.sampled_from(["", " ", "T", "x", "-", "  "]),
                      st.sampled_from(["", "08:26:00", "12:00", "junk"]))
texts = st.one_of(st.none(), date_like,
                  date_like.map(lambda t: "  " + t), st.text(alphabet="0123456789-/ T:xN", max_size=14))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_sale_date_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string")
    got = {r["i"]: r["s"] for r in df.select("i", sale_date("d").alias("s")).collect()}
    assert all(got[i] == python_sale_date(v) for i, v in enumerate(values)), [
        (v, got[i], python_sale_date(v)) for i, v in enumerate(values) if got[i] != python_sale_date(v)]
