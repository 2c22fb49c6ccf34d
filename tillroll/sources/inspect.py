"""Schema inspection for any CSV file a user picks.

Exports arrive in many shapes: ``;`` or tab separated, in Latin-1 or UTF-16,
with dates such as ``31/12/2011``. :func:`inspect_csv` finds the shape before
inferring types:

1. encoding and separator come from one aggregation over all lines: invalid
   UTF-8 or NUL characters, and per candidate separator its most common count
   per line;
2. Spark infers the types from all records;
3. text columns are tested against common date layouts and for numbers with a
   decimal comma in one aggregation pass over all rows, so a date column stored
   as text is reported with its layout, and ``1.234,50`` as a number.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.csv import SCHEMA_ROW, TYPE_FORMS, infer_csv_schema, read_csv, schema_rows

# Separators tried, in order of preference when equally consistent.
CANDIDATE_SEPARATORS = (";", ",", "\t", "|")

# Day-first and month-first date layouts tried on text columns.
CANDIDATE_LAYOUTS = ("d/M/yyyy", "d/M/yyyy H:mm", "d/M/yyyy H:mm:ss", "M/d/yyyy", "M/d/yyyy H:mm",
                     "d.M.yyyy", "d-M-yyyy", "yyyy/M/d", "yyyyMMdd")

# Numbers as much of Europe writes them: a decimal comma, and dots between thousands or none.
DECIMAL_COMMA = ","
_COMMA_NUMBER = r"^[-+]?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?\z"

_BOM = "\ufeff"  # byte-order mark some editors put before the header


def sniff_lines(spark: SparkSession, path: str) -> dict:
    """One aggregation over every text line of the input.

    Returns ``nul`` and ``invalid`` (lines holding NUL characters, lines that are
    not valid UTF-8) and, per candidate separator, ``modes[sep]``: the most
    common number of times it occurs on a line (0 when it rarely occurs).
    """
    line = F.col("value")
    # Quoted text may hold any separator.
    bare = F.regexp_replace(line, '"[^"]*"', "")
    per_sep = [F.mode(F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit("")))).alias(f"s{i}")
               for i, sep in enumerate(CANDIDATE_SEPARATORS)]
    found = spark.read.text(path).agg(
        F.count_if(F.instr(line, "\x00") > 0).alias("nul"),
        F.count_if(~F.is_valid_utf8(line)).alias("invalid"),
        *per_sep).first()
    # A separator also stands between the names on the first line; a decimal comma does not.
    first = spark.read.text(path).first()
    modes = {sep: (found[f"s{i}"] or 0) if first and sep in first["value"] else 0
             for i, sep in enumerate(CANDIDATE_SEPARATORS)}
    return {"nul": found["nul"], "invalid": found["invalid"], "modes": modes}


def encoding_from(sniffed: dict) -> str:
    """``UTF-16`` when lines hold NUL characters, ``ISO-8859-1`` when any line is
    not valid UTF-8, else ``UTF-8``."""
    if sniffed["nul"]:
        return "UTF-16"
    if sniffed["invalid"]:
        return "ISO-8859-1"
    return "UTF-8"


def separator_from(modes: dict[str, int]) -> str:
    """The candidate splitting the typical line into the most fields; ``,`` if none occurs."""
    best = max(CANDIDATE_SEPARATORS, key=lambda sep: (modes.get(sep, 0), -CANDIDATE_SEPARATORS.index(sep)))
    return best if modes.get(best, 0) > 0 else ","


def text_formats(df: DataFrame, layouts: tuple[str, ...] = CANDIDATE_LAYOUTS) -> dict[str, str]:
    """For each text column, what every non-empty value is: the first date layout that fits
    them all, or ``,`` for numbers of which some have a decimal comma. Columns of other text are left out.

    All columns and formats are tested in a single aggregation over all rows.
    """
    places = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, StringType)]
    if not places:
        return {}
    checks = []
    for i in places:
        value = F.nullif(F.trim(F.col(f"c{i}")), F.lit(""))
        fits = {layout: F.try_to_timestamp(value, F.lit(layout)).isNotNull() for layout in layouts}
        fits[DECIMAL_COMMA] = value.rlike(_COMMA_NUMBER)
        checks += [F.every(F.when(value.isNotNull(), fit)).alias(f"c{i} {form}") for form, fit in fits.items()]
        checks.append(F.some(F.contains(value, F.lit(DECIMAL_COMMA))).alias(f"c{i} has comma"))
    found = df.toDF(*[f"c{i}" for i in range(len(df.columns))]).agg(*checks).first()
    forms = {}
    for i in places:
        fitting = [form for form in layouts if found[f"c{i} {form}"]]
        if found[f"c{i} has comma"] and found[f"c{i} {DECIMAL_COMMA}"]:
            fitting.append(DECIMAL_COMMA)
        if fitting:
            forms[df.columns[i]] = fitting[0]
    return forms


def has_header(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> bool:
    """Whether the first line names the columns rather than holding data.

    A header shows as text above a column of numbers, dates or truth values. Files of text
    columns only are taken to have a header, the usual case. ``schema`` is the one inferred
    from the records after the first line, if it is known already.
    """
    schema = schema or infer_csv_schema(spark, path, header=True, **options)
    typed = [i for i, field in enumerate(schema.fields) if not isinstance(field.dataType, StringType)]
    if not typed:
        return True
    forms = (*TYPE_FORMS.values(), r"(?i)^(true|false)\z")
    is_value = [reduce(or_, [F.col(f"_c{i}").rlike(form) for form in forms]) for i in typed]
    first = read_csv(spark, path, header=False, infer_schema=False, **options).select(is_value).first()
    return first is None or any(value is False for value in first)


def inspect_csv(spark: SparkSession, path: str, *, encoding: str | None = None,
                sep: str | None = None, header: bool | None = True) -> DataFrame:
    """Describe any CSV input: one row per column.

    Columns ``position, name, nullable, type, date_layout, separator, encoding, decimal_mark``;
    ``date_layout`` names the layout of a text column holding dates, else NULL. Columns of
    numbers with a decimal comma have type ``double`` and ``decimal_mark`` ``,``, others NULL.
    ``header=None`` detects whether the first line is a header (see :func:`has_header`).
    """
    if encoding is None or sep is None:
        # Separators are ASCII, so undecodable bytes elsewhere do not disturb the counts.
        sniffed = sniff_lines(spark, path)
        encoding = encoding or encoding_from(sniffed)
        sep = sep or separator_from(sniffed["modes"])
    shape = {"sep": sep, "encoding": encoding}
    schema = infer_csv_schema(spark, path, header=header is not False, **shape)
    if header is None:
        header = has_header(spark, path, schema, **shape)
        if not header:
            schema = infer_csv_schema(spark, path, header=False, **shape)
    forms = text_formats(read_csv(spark, path, header=header, schema=schema, **shape))
    rows = []
    for position, name, nullable, kind in schema_rows(schema):
        form = forms.get(name)
        comma = form == DECIMAL_COMMA
        rows.append((position, name.lstrip(_BOM), nullable, "double" if comma else kind, None if comma else form, sep, encoding,
                     DECIMAL_COMMA if comma else None))
    return spark.createDataFrame(rows, StructType([
        *SCHEMA_ROW.fields,
        StructField("date_layout", StringType(), True),
        StructField("separator", StringType(), False),
        StructField("encoding", StringType(), False),
        StructField("decimal_mark", StringType(), True)]))
