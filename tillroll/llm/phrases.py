"""Phrases: which words stand together far more often than their parts do elsewhere.

Every run of up to four words gets a Rabin-Karp fingerprint, computed for a whole slice of
text at a time. Only fingerprints are counted: each comes with a pointer to one place where
the phrase stands, and the texts of the frequent phrases alone are read from there, where the
fingerprint is verified against the words.

Most runs of words are rare. A first pass therefore counts word pairs in a table of fixed size,
in which several pairs may share a place. A pair whose place stays below the least count is
rare for certain, and so is every longer phrase around it; neither is counted further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import SpanHashes, mixed, text_slices
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
SLICE_BYTES = 4 << 20
# Places for word pairs, and how many of them are added up at a time.
PLACES_LOG2, BLOCK_LOG2 = 24, 16

_PHRASE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_CHECK_BASE = np.uint64(0xFF51AFD7ED558CCD)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(mark) for mark in ".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


class _Words:
    """The words of a slice of texts, with fingerprints of all phrases that start at each word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_GAPS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.document = np.searchsorted(offsets, self.starts, "right") - 1
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])[self.starts]
        joined = (breaks[1:] == breaks[:-1]) & (self.document[1:] == self.document[:-1])
        # How many words of the same piece follow each word, up to the longest phrase.
        self.following = np.zeros(len(self.starts), np.int8)
        for _ in range(LONGEST - 1):
            self.following[:-1] = np.where(joined, np.minimum(self.following[1:] + 1, LONGEST - 1), 0)
        self._words = SpanHashes(data).of(self.starts, self.ends)
        self.offsets, self._data = offsets, data
        # Phrases of different languages are different phrases.
        self._langs = langs[self.document]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word of each phrase of ``length`` words, its fingerprint)."""
        at = np.flatnonzero(self.following >= length - 1)
        return at, self._fold(at, length, _PHRASE_BASE)

    def proofs(self, at: np.ndarray, length: int) -> np.ndarray:
        """A second, independent fingerprint of 31 bits, with the phrase's length in the last three bits."""
        return ((self._fold(at, length, _CHECK_BASE) >> np.uint64(33)) << np.uint64(3)).astype(np.int64) | length

    def text(self, at: int, length: int) -> str:
        """The phrase that starts at a word, its words joined by single spaces."""
        return " ".join(self._data[self.starts[k]:self.ends[k]].tobytes().decode() for k in range(at, at + length))

    def _fold(self, at: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
        return mixed(reduce(lambda value, k: value * base + self._words[at + k], range(length), self._langs[at]) * base)


def _lang_hashes(column: pa.Array) -> np.ndarray:
    """A number per language, the same in every task."""
    coded = column.dictionary_encode()
    names = b"".join(name.encode() for name in coded.dictionary.to_pylist())
    ends = np.cumsum([0, *(len(name.encode()) for name in coded.dictionary.to_pylist())])
    hashes = SpanHashes(np.frombuffer(names, np.uint8)).of(ends[:-1], ends[1:])
    return hashes[coded.indices.to_numpy()]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
        yield rows, _Words(data, offsets, _lang_hashes(rows.column("lang")))


def _place(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word pairs per place: for each block of places those in use, and their counts up to 255."""
    counts = np.zeros(1 << PLACES_LOG2, np.uint8)
    for _, words in _slices(batches):
        places, times = np.unique(_place(words.phrases(2)[1]), return_counts=True)
        counts[places] = np.minimum(counts[places] + times, 255)
    for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_LOG2)):
        used = np.flatnonzero(part)
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([used.astype(np.uint16).tobytes()]), pa.array([part[used].tobytes()])],
                names=["block", "used", "counts"])


def _frequent_places(texts: DataFrame, least: int) -> np.ndarray:
    """One bit per place: whether its word pairs together reach ``least``. Its size is fixed."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(1 << BLOCK_LOG2, np.int64), None
        for batch in batches:
            for block, used, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total[np.frombuffer(used, np.uint16)] += np.frombuffer(counts, np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(total >= min(least, 255)).tobytes()])], names=["block", "bits"])

    frequent = np.zeros((1 << (PLACES_LOG2 - BLOCK_LOG2), 1 << (BLOCK_LOG2 - 3)), np.uint8)
    blocks = texts.mapInArrow(_count_pairs, "block bigint, used binary, counts binary").groupBy("block").applyInArrow(add_up, "block bigint, bits binary")
    for row in blocks.collect():
        frequent[row.block] = np.frombuffer(row.bits, np.uint8)
    return frequent.ravel()


def _count_phrases(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang, print, proof, f, doc_id`` per slice of text: how often each phrase stands there, and one document
    that holds it, for single words and for phrases all of whose word pairs may be frequent.
    The empty phrase, with print and proof 0, stands at every word."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(document: np.ndarray, prints: np.ndarray, proofs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            taken = pa.array(document)
            return pa.RecordBatch.from_arrays([
                rows.column("lang").take(taken), pa.array(prints.astype(np.int64)), pa.array(proofs.astype(np.int64)),
                pa.array(times.astype(np.int64)), rows.column("doc_id").take(taken)], names=["lang", "print", "proof", "f", "doc_id"])

        for rows, words in _slices(batches):
            document, times = np.unique(words.document, return_counts=True)
            none = np.zeros(len(document), np.int64)
            yield rows_of(document, none, none, times)
            pair_at, pairs = words.phrases(2)
            place = _place(pairs)
            fine = np.zeros(len(words.starts) + LONGEST, bool)
            fine[pair_at] = (frequent[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1
            for length in range(1, LONGEST + 1):
                at, prints = words.phrases(length)
                if length > 1:
                    keep = np.logical_and.reduce([fine[at + k] for k in range(length - 1)])
                    at, prints = at[keep], prints[keep]
                prints, first, times = np.unique(prints, return_index=True, return_counts=True)
                yield rows_of(words.document[at[first]], prints, words.proofs(at[first], length), times)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"lang string, print bigint, proof bigint, f bigint, doc_id {id_type}")


def _read_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted phrase, found in its document by both fingerprints."""
    for rows, words in _slices(batches):
        wanted = {(row["print"], row["proof"]): row["f"] for group in rows.column("wanted").to_pylist() for row in group}
        prints = np.sort(np.fromiter({key[0] for key in wanted}, np.int64))
        for length in range(1, LONGEST + 1):
            at, found = words.phrases(length)
            found = found.view(np.int64)
            hit = prints[np.minimum(np.searchsorted(prints, found), len(prints) - 1)] == found
            found, first = np.unique(found[hit], return_index=True)
            at = at[hit][first]
            keys = zip(found.tolist(), words.proofs(at, length).tolist())
            kept = [(k, wanted[key]) for k, key in zip(at.tolist(), keys) if key in wanted]
            langs = rows.column("lang").take(pa.array(words.document[[k for k, _ in kept]] if kept else [], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array([length] * len(kept), pa.int32()), pa.array([words.text(k, length) for k, _ in kept], pa.string()),
                 pa.array([f for _, f in kept], pa.int64())], names=["lang", "length", "phrase", "f"])


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, length, phrase, f`` of all phrases of one to four words that occur at least ``least`` times in a language.

    The row of length 0 holds the number of all words of the language. A NULL ``lang`` is ``und``.
    """
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = (_count_phrases(texts, _frequent_places(texts, least)).groupBy("lang", "print", "proof")
              .agg(F.sum("f").alias("f"), F.min("doc_id").alias("doc_id")).where((F.col("f") >= least) | (F.col("proof") == 0)))
    folder = fresh_folder(docs.sparkSession, "phrase-counts")
    counts.write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    wanted = (counts.where("proof != 0").groupBy(F.col("doc_id").alias("holder"), F.col("lang").alias("its_lang"))
              .agg(F.collect_list(F.struct("print", "proof", "f")).alias("wanted")))
    holders = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["holder"]) & (texts["lang"] == wanted["its_lang"]))
    # Several documents of one id may hold the same phrase.
    phrases = holders.select("text", "lang", "wanted").mapInArrow(
        _read_phrases, "lang string, length int, phrase string, f bigint").dropDuplicates(["lang", "phrase"])
    return phrases.unionByName(counts.where("proof = 0").select("lang", F.lit(0).alias("length"), F.lit("").alias("phrase"), "f"))


def _part(start: str, length: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words hold together most.

    Texts are lower-cased (A to Z) and end a phrase at ``.,;:!?`` and line breaks. ``a``, ``l`` and
    ``r`` count the phrase and its two parts at the cut that speaks most against it; ``score`` is
    2,000,000 * a / (l + r), rounded down. A phrase goes if a longer one covers four fifths of its
    occurrences. ``n`` counts all words of the language. Texts without words add nothing, and an
    empty table gives no rows.
    """
    folder = fresh_folder(docs.sparkSession, "phrases")
    frequent_phrases(docs, least).write.parquet(folder)
    known = docs.sparkSession.read.parquet(folder)
    counted = known.where("length > 0").select("lang", "phrase", "f")
    candidates = known.where("length > 1").select("lang", "length", "phrase", F.col("f").alias("a"))

    cuts = candidates.select("*", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).select(
        "*", _part("1", "k").alias("left"), _part("k + 1", "length - k").alias("right"))
    cuts = (cuts.join(counted.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(counted.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), "
                   "start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    around = (candidates.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = weakest.join(around, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = known.where("length = 0").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents of a data folder."""
    return collocations(read_table(spark, data_dir, "documents"))
