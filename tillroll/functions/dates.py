"""Sale-date parsing and month labels.

Till exports carry the sale date as free text: mostly ``yyyy-mm-dd``, sometimes
with a time of day, sometimes junk. All helpers here are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column

# Short lower-case English month names, January to December, as the monthly
# sales chart labels its twelve slots.
MONTH_LABELS = ("jan", "feb", "mar", "apr", "may", "jun",
                "jul", "aug", "sep", "oct", "nov", "dec")

# A leading ISO calendar date, alone or followed by a space or 'T' and more text.
_ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}(?:[ T]|\z)"


def sale_date(date_text: Column | str) -> Column:
    """The sale date of a till line, or NULL when it has none.

    The space-trimmed text must begin with a real ``yyyy-mm-dd`` date (four-digit
    year), either alone or followed by a space or ``T`` and more text. Anything
    else (NULL, empty text, ``N/A``, ``31/12/2011``, ``2011-02-30``) gives NULL.
    Parsing never raises, whatever the session's ANSI setting.
    """
    text = F.trim(as_column(date_text).cast("string"))
    # The pattern fixes the shape; Spark's own string-to-date cast (much cheaper
    # than a datetime formatter) then rejects impossible days such as 2011-02-30.
    # Year 0000 is no date outside Spark.
    return F.when(text.rlike(_ISO_DATE_PREFIX) & ~text.startswith("0000"), F.substring(text, 1, 10).try_cast("date"))


def sale_date_from_layout(date_text: Column | str, layout: str) -> Column:
    """The sale date when the whole text matches a caller-given layout.

    ``layout`` uses Spark's datetime pattern letters, e.g. ``d/M/yyyy`` or
    ``d/M/yyyy H:mm``. Text that does not match, or names no real date, gives
    NULL rather than an error.
    """
    parsed = F.try_to_timestamp(as_column(date_text).cast("string"), F.lit(layout))
    return F.to_date(parsed)


def month_label(month: Column | str) -> Column:
    """``jan`` … ``dec`` for a month number 1-12; NULL otherwise."""
    labels = F.array(*[F.lit(label) for label in MONTH_LABELS])
    return F.get(labels, as_column(month).cast("int") - 1)
