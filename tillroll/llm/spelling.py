"""Spelling variants: which words are one typing slip away from a more frequent one.

Words that differ by one letter agree outside a small part of the word. They are therefore
dealt into groups by what remains when one part is left out, so that every near pair meets in
some group, and only groups are searched. A search uses a bit-sliced position index: for each
position and letter, one bit per word that has this letter there. A word is compared with all
words of a block at once, letter by letter, while two kinds of sets are carried along: the words
that agree so far, and those that agree but for one letter, in place or shifted by one position.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import fresh_folder

LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10
# Words searched together, and the most words that one group may hold before words are cut finer.
BLOCK_WORDS = 1024
GROUP_WORDS = 4096
BLOCK_CELLS = 1 << 22
_LETTERS = r"[A-Za-zÀ-ÿ]"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word``: each maximal run of at least ``least_letters`` Latin letters,
    with A to Z in lower case. A NULL text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({_LETTERS}{{{least_letters},}})"))).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", _CAPITALS, _SMALL)).alias("word"))


def _dealt(vocabulary: DataFrame, parts: int, least_letters: int) -> DataFrame:
    """Each word once for every group it belongs to: ``letters, group, word, n``.

    A group is made for words of ``letters`` letters and those with one more. It holds the words
    that agree before and after one of ``parts`` equal parts of the shorter length.
    """
    letters = F.explode(F.filter(F.array(F.length("word"), F.length("word") - 1), lambda size: size >= least_letters))
    sized = vocabulary.select("word", "n", letters.alias("letters"))
    part = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    before = F.expr(f"letters * part div {parts}").cast("int")
    after = (F.col("letters") - F.expr(f"letters * (part + 1) div {parts}")).cast("int")
    rest = F.xxhash64("letters", "part", F.left("word", before), F.right("word", after))
    return part.select("letters", rest.alias("group"), "word", "n")


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of distinct ``words`` that differ by exactly one letter inserted, deleted or replaced."""
    sizes = np.array([len(word) for word in words])
    order = np.argsort(sizes, kind="stable")
    sizes, longest = sizes[order], int(sizes.max(initial=0))
    shapes = np.array(words, dtype=f"U{longest + 2}")[order].view(np.uint32).reshape(len(words), longest + 2)
    alphabet, codes = np.unique(shapes, return_inverse=True)
    codes = codes.reshape(shapes.shape).astype(np.int32)
    width = -(-len(words) // 64) * 64

    def bits(flags: np.ndarray) -> np.ndarray:
        """One bit per word, packed into 64-bit numbers."""
        padded = np.zeros((*flags.shape[:-1], width), bool)
        padded[..., :flags.shape[-1]] = flags
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    def slices(position: int) -> np.ndarray:
        return bits(codes[:, position] == np.arange(len(alphabet))[:, None])

    full = np.full((len(words), width // 64), ~np.uint64(0))
    same, replaced, longer = full, np.zeros_like(full), full
    here, found, first = slices(0), [], 0
    for position in range(longest):
        start = int(np.searchsorted(sizes, position, "right"))
        same, replaced, longer = (rows[start - first:] for rows in (same, replaced, longer))
        first = start
        letter, after = codes[first:, position], slices(position + 1)
        match = here[letter]
        replaced = (replaced & match) | same
        same = same & match
        longer = (longer & after[letter]) | same
        here = after
        done = int(np.searchsorted(sizes, position + 1, "right")) - first
        if done:
            near = replaced[:done] & ~same[:done] & bits(sizes == position + 1)
            more = longer[:done] & bits(sizes == position + 2)
            for hits, both in ((near, False), (more, True)):
                rows = np.flatnonzero(hits.any(axis=1))
                at, other = np.nonzero(np.unpackbits(hits[rows].view(np.uint8), axis=1, bitorder="little"))
                pair = order[rows[at] + first], order[other]
                found += [pair, pair[::-1]] if both else [pair]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs within blocks of whole groups; rows come sorted by letters and group."""
    held: dict[str, int] = {}
    last = None
    for batch in batches:
        for letters, group, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if group != last and (len(held) >= BLOCK_WORDS or len(held) * (letters + 3) > BLOCK_CELLS):
                yield _pairs(held)
                held = {}
            last = group
            held[word] = n
    if held:
        yield _pairs(held)


def _pairs(held: dict[str, int]) -> pa.RecordBatch:
    a, b = near_words(list(held))
    words, counts = pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())
    return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), counts.take(pa.array(b))],
                                      names=["word", "near_word", "near_n"])


def _roots(links: DataFrame, steps: int) -> DataFrame:
    """``word, root``: where each chain of forms ends. Each round doubles the steps taken; none has more than ``steps``."""
    reach = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reach = reach.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return reach


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Group the spellings of each word; ``words`` has one row per occurrence in its column ``word``.

    Only words of at least ``least_letters`` letters that occur at least ``least_count`` times count.
    One row per such word: ``word``; ``form``, its most frequent near word (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent, else NULL; ``root``, where
    following forms ends; ``n``, ``n_near`` (number of near words), ``form_n``. NULLs don't count;
    an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    spark = words.sparkSession
    counted = fresh_folder(spark, "words")
    (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
     .where(F.col("n") >= least_count).write.parquet(counted))
    vocabulary = spark.read.parquet(counted)
    most, longest = vocabulary.agg(F.max("n"), F.max(F.length("word"))).first()

    parts = 4
    while (_dealt(vocabulary, parts, least_letters).groupBy("group").count().agg(F.max("count")).first()[0] or 0) > GROUP_WORDS \
            and parts < longest:
        parts *= 2
    grouped = _dealt(vocabulary, parts, least_letters).repartition("group").sortWithinPartitions("letters", "group")
    pairs = grouped.mapInArrow(_search, "word string, near_word string, near_n bigint")
    # A pair may meet in more than one group.
    near = (pairs.repartition("word").distinct().groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near_word")).alias("best")))
    fits = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, -F.col("best.minus_n")).alias("form_n"))
    found = fresh_folder(spark, "forms")
    forms.write.parquet(found)
    forms = spark.read.parquet(found)
    # Counts grow by the ratio at every step, which bounds the steps.
    steps = int(math.log(max(most or 1, 1), ratio)) + 1
    roots = _roots(forms.where("form IS NOT NULL"), steps)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
