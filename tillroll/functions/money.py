"""Exact, order-independent money totals.

A plain double sum depends on the order in which partial sums meet, and at
billions of rows per group its error reaches whole pence. A decimal sum is
exact but several times slower, because a sum wider than 18 digits cannot use
Spark's 64-bit fast path.

Each amount is therefore split into three parts:

* ``whole pence``: amounts that are an exact number of pence (nearly all till
  lines) are summed as 64-bit integers: exact and as fast as a double sum;
* ``fine pounds``: other amounts, those from 10 million pounds up included, below 1e18 are summed as a ``DECIMAL(28,8)``;
* ``far pounds``: amounts beyond, infinities and NaN are summed as doubles, so
  they show in the total as they would in a plain sum.

All parts are ordinary ``sum`` aggregates, so they combine map-side, merge
across batches and can be stored and re-summed later. :func:`rounded_total`
joins them and rounds to pence, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column

WHOLE_PENCE = "whole_pence"
FINE_POUNDS = "fine_pounds"
FAR_POUNDS = "far_pounds"
MONEY_PARTS = (WHOLE_PENCE, FINE_POUNDS, FAR_POUNDS)

# Amounts below this are summed as whole pence: even nine billion of them fit 64 bits.
_PENCE_SAFE_LIMIT = 1e7
_FINE_LIMIT = 1e18
_FINE_TYPE = "decimal(28,8)"


def money_parts(amount: Column | str) -> tuple[Column, Column, Column]:
    """Per-row (whole pence, fine pounds, far pounds); exactly one is non-NULL for a non-NULL amount."""
    x = as_column(amount).cast("double")
    pence = F.rint(x * 100)
    in_pence = (F.abs(x) < _PENCE_SAFE_LIMIT) & ((pence / 100) == x)
    whole = F.when(in_pence, pence.cast("bigint"))
    # NaN compares as greater than any number.
    fine = F.when(~in_pence & (F.abs(x) < _FINE_LIMIT), x.cast(_FINE_TYPE))
    far = F.when(F.abs(x) >= _FINE_LIMIT, x)
    return whole, fine, far


def money_sums(amount: Column | str) -> list[Column]:
    """Aggregate expressions for the three parts of a group's amounts."""
    return [F.sum(part).alias(name) for part, name in zip(money_parts(amount), MONEY_PARTS)]


def merged_money_sums() -> list[Column]:
    """Aggregates that merge previously stored part sums."""
    return [F.sum(name).alias(name) for name in MONEY_PARTS]


def rounded_total() -> Column:
    """The group total rounded to pence as a DOUBLE; NULL when the group had no amounts."""
    whole, fine, far = map(F.col, MONEY_PARTS)
    total_pence = (F.coalesce(whole.cast("decimal(20,0)"), F.lit(0))
                   + F.coalesce(fine * F.lit(100).cast("decimal(3,0)"), F.lit(0)))
    rounded = F.round(total_pence, 0).cast("double") / 100
    return (F.when(far.isNotNull(), far + rounded)
            .when(whole.isNotNull() | fine.isNotNull(), rounded))
