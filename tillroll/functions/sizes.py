"""Readable file sizes and path pieces for the data-folder listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column

# Units of the readable size, each 1024 times the one before.
SIZE_UNITS = ("bytes", "KB", "MB", "GB", "TB")

_SEPARATORS = r"[/\\]"


def human_bytes(size: Column | str) -> Column:
    """A byte count as text such as ``0.0 bytes``, ``1.2 KB`` or ``1024.0 KB``.

    The unit is the largest power of 1024 (up to TB) not above the size, chosen
    before rounding; the value is printed with one decimal, exact binary halves
    rounding to even. Negative sizes print in bytes. NULL sizes and sizes of
    1024**5 or more give NULL.

    The arithmetic is on integers: the size in tenths of the unit is
    ``size * 10 / 1024**k`` with an explicit half-to-even step, so no double
    rounding creeps in for large sizes.
    """
    n = as_column(size).cast("bigint")
    unit_index = (F.when(n < 1024, 0)
                  .when(n < 1024 ** 2, 1)
                  .when(n < 1024 ** 3, 2)
                  .when(n < 1024 ** 4, 3)
                  .when(n < 1024 ** 5, 4))
    divisor = F.pow(F.lit(1024), unit_index).cast("bigint")  # a power of two, exact
    tenths = n * 10
    quotient = F.call_function("div", tenths, divisor)
    remainder = tenths - quotient * divisor
    rounds_up = (remainder * 2 > divisor) | ((remainder * 2 == divisor) & (quotient % 2 == 1))
    scaled = quotient + F.when(rounds_up, 1).otherwise(0)
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    scaled_text = F.concat(
        F.call_function("div", scaled, F.lit(10)).cast("string"), F.lit("."),
        (scaled % 10).cast("string"), F.lit(" "), F.element_at(units, unit_index + 1))
    # Whole bytes need no division; the branch also keeps huge negative sizes away
    # from the multiplication.
    return F.when(unit_index == 0, F.concat(n.cast("string"), F.lit(".0 bytes"))).when(
        unit_index > 0, scaled_text)


def path_name(path: Column | str) -> Column:
    """Text after the last ``/`` or ``\\``; the whole path without either; empty after a trailing one."""
    return F.element_at(F.split(as_column(path), _SEPARATORS, -1), -1)


def path_parent(path: Column | str) -> Column:
    """Text before the last ``/`` or ``\\``; NULL when the path has neither."""
    p = as_column(path)
    return F.when(p.rlike(_SEPARATORS), F.regexp_extract(p, r"(?s)^(.*)[/\\][^/\\]*$", 1))
