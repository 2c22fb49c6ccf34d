"""CSV exports: reading them and reporting their inferred schemas.

Reading follows the dashboard's conventions: a header row, types inferred from
the data, and quoted fields that may span lines. Quotes inside a quoted field
are doubled (RFC 4180), so ``escape='"'`` is the default here.

Type inference is Spark's own, run as a distributed job over every record
(no sampling). With ``multiLine`` on, Spark cannot split a file, so a file is
one task. Files above LARGE_FILE_BYTES are therefore first looked through: if
every record stands on a line of its own, many tasks share them. Keep larger
exports with line breaks in their fields as many files. Passing ``schema`` skips
inference altogether, so the data of smaller files is read once.

Schema reports are built from each input's ``StructType``: metadata of a few
rows per file, never data rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

CSV_READ_DEFAULTS = {
    "header": True,
    "inferSchema": True,
    "samplingRatio": 1.0,
    "multiLine": True,
    "escape": '"',
}

SCHEMA_ROW = StructType([
    StructField("position", IntegerType(), False),
    StructField("name", StringType(), False),
    StructField("nullable", BooleanType(), False),
    StructField("type", StringType(), False),
])

# Files of this size are worth a look at whether several tasks can share them.
LARGE_FILE_BYTES = 256 * 1024 * 1024

# How many schema inferences run at once when several inputs are described.
_PARALLEL_INFERENCES = 8


def read_csv(spark: SparkSession, path: str | list[str], *, header: bool = True,
             infer_schema: bool = True, multi_line: bool = True,
             schema: StructType | str | None = None, text_columns: tuple[str, ...] = (), **options) -> DataFrame:
    """Read CSV files into a DataFrame.

    ``header``: the first line names the columns (else ``_c0``, ``_c1``, …).
    ``infer_schema``: type columns from all records (else every column is text). Codes
    such as ``7D``, months and times of day stay text, though Spark would read numbers
    and dates in them.
    ``text_columns``: columns that stay text whatever they hold.
    ``multi_line``: a quoted field may contain line breaks.
    ``schema``: a caller-given schema, applied by position; no inference pass,
    and a field that does not parse as its type becomes NULL with its row kept.
    Other keyword options go to Spark's CSV reader unchanged.
    """
    opts = dict(CSV_READ_DEFAULTS, header=header, inferSchema=infer_schema and schema is None,
                multiLine=multi_line)
    opts.update(options)
    if multi_line and _has_large_file(spark, path) and _records_are_lines(spark, path, opts):
        opts["multiLine"] = False
    reader = spark.read.options(**{k: _option_text(v) for k, v in opts.items()})
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    found = reader.csv(path)
    if schema is not None or not infer_schema:
        return found
    texts = spark.read.options(**{k: _option_text(v) for k, v in {**opts, "inferSchema": False}.items()})
    kept = {*text_columns, *_misread_columns(found.schema, texts.csv(path))}
    if not kept & {*found.columns}:
        return found
    fields = [StructField(f.name, StringType() if f.name in kept else f.dataType, True) for f in found.schema.fields]
    return texts.schema(StructType(fields)).csv(path)


def _has_large_file(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any file is larger than LARGE_FILE_BYTES (lists the files, reads none)."""
    files = spark.read.format("binaryFile").load(path)
    return not files.where(F.col("length") > LARGE_FILE_BYTES).select("length").isEmpty()


def _records_are_lines(spark: SparkSession, path: str | list[str], opts: dict) -> bool:
    """Whether reading line by line gives the same records (one pass, split among tasks).

    Each line must consist of whole fields, quoted as RFC 4180 has it. Layouts in which that
    cannot be told from the quotes are left to the reader for records of several lines.
    """
    known = {*CSV_READ_DEFAULTS, "sep", "encoding"}
    if not known.issuperset(opts) or opts["escape"] != '"' or str(opts.get("encoding", "UTF-8")).upper() not in ("UTF-8", "ISO-8859-1"):
        return False
    sep = rf"\Q{opts.get('sep', ',')}\E"
    line = F.col("value")
    unquoted = F.regexp_replace(line, rf'(?<=^|{sep})"[^"]*+(?:""[^"]*+)*+"(?={sep}|\r?\z)', "")
    # A carriage return within a line or a line of white space would be read differently.
    odd = (line.contains('"') & unquoted.contains('"')) | line.rlike(r"\r(?!\z)|^(?!\r?\z)[\x00-\x20]+\z")
    return spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


# What the text of a typed column must look like, by the type that was inferred.
TYPE_FORMS = {
    "double": r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z",
    "date": r"^\s*\d{4}-\d{2}-\d{2}\s*\z",
    "timestamp": r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}\S*(\s?\S+)?)?\s*\z",
}


def _misread_columns(schema: StructType, texts: DataFrame) -> list[str]:
    """Columns typed as a number or date although some of their text is neither (one pass)."""
    checked = [(k, f.name, TYPE_FORMS[f.dataType.typeName()]) for k, f in enumerate(schema.fields)
               if f.dataType.typeName() in TYPE_FORMS]
    if not checked:
        return []
    renamed = texts.toDF(*[f"c{k}" for k in range(len(texts.columns))])
    bad = renamed.agg(*[F.max(~F.col(f"c{k}").rlike(form)).alias(f"c{k}") for k, _, form in checked]).first()
    return [name for k, name, _ in checked if bad[f"c{k}"]]


def _option_text(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def type_name(data_type: DataType) -> str:
    """Lower-case type name as the schema viewer shows it: ``integer``, ``long``, ``decimal(20,0)``…"""
    value = data_type.jsonValue()
    return value if isinstance(value, str) else data_type.simpleString()


def schema_rows(schema: StructType) -> list[tuple[int, str, bool, str]]:
    """``(position, name, nullable, type)`` per field, 1-based, in schema order."""
    return [(i, f.name, f.nullable, type_name(f.dataType)) for i, f in enumerate(schema.fields, start=1)]


def schema_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows ``position, name, nullable, type``."""
    return spark.createDataFrame(schema_rows(schema), SCHEMA_ROW)


def infer_csv_schema(spark: SparkSession, path: str | list[str], **options) -> StructType:
    """Infer the schema of CSV input from all its records (one distributed job)."""
    return read_csv(spark, path, **options).schema


def infer_csv_schemas(spark: SparkSession, paths: list[str], **options) -> list[StructType]:
    """Infer several inputs' schemas; the inference jobs run concurrently on the cluster."""
    if not paths:
        return []
    workers = min(_PARALLEL_INFERENCES, len(paths))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda p: infer_csv_schema(spark, p, **options), paths))


def describe_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Infer a CSV input's schema and list ``position, name, nullable, type`` per column."""
    return schema_frame(spark, infer_csv_schema(spark, path, **options))


def _base_name(path: str) -> str:
    return path.rstrip("/").replace("\\", "/").rsplit("/", 1)[-1]


def csv_schema_report(spark: SparkSession, paths: list[str], **options) -> DataFrame:
    """For each CSV file: one row per column with the file's column count.

    Columns ``file_name, position, name, nullable, type, column_count``.
    """
    schemas = infer_csv_schemas(spark, list(paths), **options)
    rows = []
    for path, schema in zip(paths, schemas):
        width = len(schema.fields)
        rows += [(_base_name(path), *row, width) for row in schema_rows(schema)]
    return spark.createDataFrame(rows, StructType([
        StructField("file_name", StringType(), False), *SCHEMA_ROW.fields,
        StructField("column_count", IntegerType(), False)]))


def path_below(file: Column, root: str) -> Column:
    """The part of a file's URI below the folder ``root``, whatever scheme and host either names."""
    folder = urlparse(root).path.rstrip("/") + "/"
    return F.substr(F.regexp_replace(file, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit(len(folder) + 1))


def list_datasets(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The datasets under ``root``: ``(subfolder name, subfolder path)`` for each
    subfolder holding at least one data file, sorted by name.

    The listing is Spark's own file index (``binaryFile`` source, path column
    only, so no file content is read). Names starting with ``_`` or ``.`` are
    not data and are skipped, as Spark's readers skip them.
    """
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    relative = path_below(F.col("path"), root)
    names = (files.select(F.substring_index(relative, "/", 1).alias("dataset"),
                          F.instr(relative, "/").alias("depth_mark"))
             .where(F.col("depth_mark") > 0)
             .select("dataset").distinct())
    found = sorted(r["dataset"] for r in names.collect())
    return [(name, f"{root}/{name}") for name in found]


def describe_datasets(spark: SparkSession, datasets: list[tuple[str, str]], **options) -> DataFrame:
    """One row per dataset column: ``dataset, position, name, nullable, type``."""
    schemas = infer_csv_schemas(spark, [path for _, path in datasets], **options)
    rows = [(name, *row) for (name, _), schema in zip(datasets, schemas) for row in schema_rows(schema)]
    return spark.createDataFrame(rows, StructType([
        StructField("dataset", StringType(), False), *SCHEMA_ROW.fields]))


def dataset_schema_catalog(spark: SparkSession, root: str, **options) -> DataFrame:
    """Catalog every CSV dataset (one per subfolder of ``root``) with its inferred columns."""
    return describe_datasets(spark, list_datasets(spark, root), **options)


def schema_summary(described: DataFrame) -> DataFrame:
    """``dataset, column_count`` from the rows of :func:`describe_datasets`."""
    return described.groupBy("dataset").agg(F.count(F.lit(1)).alias("column_count"))


def dataset_column_counts(spark: SparkSession, datasets: list[tuple[str, str]]) -> DataFrame:
    """``dataset, column_count`` from each dataset's header alone (no inference pass)."""
    return schema_summary(describe_datasets(spark, datasets, infer_schema=False))
