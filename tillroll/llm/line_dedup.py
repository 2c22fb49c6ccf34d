"""Removing lines, or runs of lines, that documents repeat.

The corpus is read as sequences of line ids. Prefix doubling ranks the suffixes of all
sequences: runs of one line get a rank, two neighbouring runs with their ranks make a
run twice as long, and so on up to the shortest run that counts. Suffixes with equal
ranks at that depth are copies of one run. The first copy in the corpus stays, later ones go.
After every step only runs that occur again go on, so later steps are small.

To list the longest repeated runs, the doubling goes on until no run occurs again. The ranks
of all steps, put together from the longest down, then give each line the exact length of the
longest run that starts there and occurs again.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

# Boilerplate is often a single line.
LEAST_LINES = 1
# What a blank line may hold, the carriage return of Windows line ends among it.
_WHITE_SPACE = "".join(map(chr, [9, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _occurring_again(runs: DataFrame) -> DataFrame:
    """The runs whose rank occurs in more than one place, with the first of these places.

    The first and last places are found before the shuffle. They are stored, as adaptive execution splits a join
    only where neither side still has to be grouped: a line that a third of all documents share
    is then dealt over many tasks."""
    place, folder = F.struct("doc_id", "version", "line"), fresh_folder(runs.sparkSession, "repeated-runs")
    again = runs.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("NOT (first <=> last)").drop("last")
    again.write.parquet(folder)
    return runs.drop("first").join(runs.sparkSession.read.parquet(folder), "rank")


def _longer(runs: DataFrame, by: int) -> DataFrame:
    """Join each run to the one that starts ``by`` lines later in the same document."""
    later = Window.partitionBy("doc_id", "version").orderBy("line").rangeBetween(by, by)
    return (runs.withColumn("next", F.first("rank").over(later)).where("next IS NOT NULL")
            .withColumn("rank", F.struct(F.xxhash64("rank", "next").alias("a"), F.xxhash64("next", "rank").alias("b"))).drop("next"))


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that isn't blank as a run of its own.

    ``version`` tells rows with one doc_id but different texts apart.
    """
    # Two hashes name a line. Blank lines take no part: the others are numbered without them.
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(_WHITE_SPACE)) != "")
    ids = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(ids).alias("line", "rank"))
            .withColumn("line", F.col("line").cast("bigint")))


def _stored(rows: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _starting(runs: DataFrame) -> DataFrame:
    """Places whose longest run is still to be found: no lines of it are known yet."""
    return runs.select(F.struct("doc_id", "version", "line").alias("place")).selectExpr(
        "place", "0L AS n_lines", "struct(0L AS a, 0L AS b) AS rank", "1L AS weight", "false AS stays_behind", "0L AS n_copies", "place AS first")


def _extended(found: DataFrame, ranks: DataFrame, by: int) -> DataFrame:
    """Make the runs longer by ``by`` lines where the longer run occurs again too.

    Copies of one run go on together. One that weighs as much as all of them also stays behind,
    for runs that share less with them."""
    after = ranks.select(F.struct("doc_id", "version").alias("doc"), F.col("line").alias("at"), F.col("rank").alias("next"))
    found = (found.withColumn("doc", F.struct("place.doc_id", "place.version")).withColumn("at", F.col("place.line") + F.col("n_lines"))
             .join(after, ["doc", "at"], "left").drop("doc", "at"))
    shared = _stored(found.where("next IS NOT NULL").groupBy("rank", "next", "n_lines")
                     .agg(F.count("*").alias("rows"), F.sum("weight").alias("copies"), F.min("place").alias("earliest"))
                     .where("rows > 1").drop("rows"), "shared-runs")
    gone_on = found.join(shared, ["rank", "next", "n_lines"], "left").selectExpr(
        "place", f"n_lines + if(copies IS NULL, 0L, {by}L) AS n_lines",
        "if(copies IS NULL, rank, struct(xxhash64(rank, next) AS a, xxhash64(next, rank) AS b)) AS rank",
        "weight", "stays_behind", "coalesce(copies, n_copies) AS n_copies", "coalesce(earliest, first) AS first")
    left_behind = shared.selectExpr("earliest AS place", "n_lines", "rank", "copies AS weight", "true AS stays_behind",
                                    "0L AS n_copies", "earliest AS first")
    return _stored(gone_on.unionByName(left_behind), "longest-runs")


def _stored_repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that occur again, once for all exact repeats of a row."""
    return _stored(_occurring_again(_lines(docs)).distinct(), "repeated-lines")


def longest_repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, version, repeated_runs): the runs of lines that occur again in the corpus and
    lie in no longer such run of their document, for documents that have any.

    Each has the number of its first line (from 0, blank lines left out), its n_lines, its
    n_copies in the corpus and the first_doc_id that holds it. Exact repeats of a row count as
    one document.
    """
    return _longest_runs(_stored_repeated_lines(docs))


def _longest_runs(lines: DataFrame) -> DataFrame:
    """:func:`longest_repeated_runs` from the stored lines that occur again."""
    levels = [lines.drop("first")]
    while not levels[-1].isEmpty():
        levels.append(_stored(_occurring_again(_longer(levels[-1], 2 ** (len(levels) - 1))).drop("first"), "runs"))
    found = _starting(levels[-1])
    for level in reversed(range(len(levels) - 1)):
        # Places with a longer repeated run have started already.
        ends_here = _starting(levels[level]).join(_starting(levels[level + 1]).select("place"), "place", "left_anti")
        found = _extended(found.unionByName(ends_here), levels[level], 2 ** level)
    before = Window.partitionBy("doc_id", "version").orderBy("line").rangeBetween(-1, -1)
    run = F.struct("line", "n_lines", "n_copies", F.col("first.doc_id").alias("first_doc_id"))
    return (found.where("NOT stays_behind").select("place.*", "n_lines", "n_copies", "first")
            .withColumn("before", F.first("n_lines").over(before)).where("before IS NULL OR before <= n_lines")
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(run)).alias("repeated_runs")))


def repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """(doc_id, version, removed): numbers of the lines to delete, for documents that have any.

    ``version`` tells rows with one doc_id but different texts apart; rows equal in both
    count as one document.
    """
    return _later_copies(_occurring_again(_lines(docs)), least_lines)


def _later_copies(runs: DataFrame, least_lines: int) -> DataFrame:
    """:func:`repeated_lines` from the lines that occur again."""
    length = 1
    while length < least_lines:
        # The last step overlaps, to reach a length that is no power of two.
        step = min(length, least_lines - length)
        runs, length = _occurring_again(_longer(runs, step)), length + step
    later = runs.where("NOT (first <=> struct(doc_id, version, line))")
    return (later.select("doc_id", "version", F.explode(F.sequence("line", F.col("line") + (least_lines - 1))).alias("line"))
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("removed")))


def remove_repeated_lines(docs: DataFrame, least_lines: int = LEAST_LINES, list_runs: bool = False) -> DataFrame:
    """``docs`` with ``text`` rid of later copies of runs of ``least_lines`` lines or more, and
    how many lines and runs that removed (n_removed_lines, n_removed_runs).

    The copy that stays is the first by doc_id, then by position; copies within one document
    count too. Lines are equal if all their characters are. Lines of nothing but white space never
    count and always stay. A NULL or empty text stays as it is; a document of which every line goes has an empty
    text. Exact repeats of a row count as one document and are changed alike.

    ``list_runs`` adds repeated_runs, see :func:`longest_repeated_runs`; first copies are listed too.
    """
    if not list_runs:
        removed = repeated_lines(docs, least_lines)
    else:
        # The texts are split into lines and compared once for both.
        lines = _stored_repeated_lines(docs)
        removed, runs = _later_copies(lines, least_lines), _longest_runs(lines).alias("l")
        removed = (removed.alias("r").join(runs, F.expr("r.doc_id <=> l.doc_id AND r.version = l.version"), "full")
                   .selectExpr("coalesce(r.doc_id, l.doc_id) AS doc_id", "coalesce(r.version, l.version) AS version", "removed", "repeated_runs"))
    removed = removed.alias("r")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("version")).alias("d")
    joined = rows.join(removed, F.expr("d.row.doc_id <=> r.doc_id AND d.version = r.version"), "left").select("row", "removed", *["repeated_runs"] * list_runs)
    # Removed lines are numbered without blank ones, so their places are looked up first. The
    # outer transforms bind the lines and places, which are then worked out once per document.
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.expr(f"""
        transform(array(split(row.text, '\\n')), lines ->
          transform(array(filter(sequence(0, size(lines) - 1), i -> btrim(lines[i], '{_WHITE_SPACE}') != '')), filled ->
            array_join(transform(array_except(sequence(0, size(lines) - 1), transform(removed, k -> filled[int(k)])),
                                 i -> lines[i]), '\\n'))[0])[0]"""))
    runs = F.expr("size(filter(removed, (k, i) -> i = 0 OR removed[i - 1] != k - 1))")
    added = {"n_removed_lines": F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")),
             "n_removed_runs": F.when(F.col("removed").isNull(), 0).otherwise(runs)}
    if list_runs:
        added["repeated_runs"] = F.coalesce("repeated_runs", F.array())
    return joined.select(
        *[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name not in added],
        *[value.alias(name) for name, value in added.items()])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, with later copies of repeated lines removed and their longest repeated runs listed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"), list_runs=True).select(
        "doc_id", "n_removed_lines", "n_removed_runs", "text", "repeated_runs")
