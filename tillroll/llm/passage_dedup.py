"""Removing byte passages that occur more than once, wherever they start.

A passage counts as repeated if it holds a 200-byte string that also starts elsewhere.
Ranking every suffix to that depth would ship each byte of the corpus hundreds of times,
so the radix passes look at groups of neighbouring suffixes first:

1. First digit: of the 73-byte strings inside a 200-byte string, the one with the least
   hash. Equal strings have equal first digits, and neighbouring strings mostly share the
   very same one, so one row stands for some 64 suffixes. Digits that occur once are done.
2. Second digit: all bytes of such a group of suffixes. Groups that agree in it are
   repeated throughout. One group of each kind goes on, to be met by the rest.
3. Last digit: each suffix that is left, to its full depth. Equal ones are repeated.

No pass sends more than hashes, except that the third gets the few hundred bytes around
the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import SpanHashes, flat_bytes, mixed, per_document, ragged_take, text_slices
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

DEPTH = 200
_REACH = 128  # a power of two; strings this many bytes apart at most share a first digit
SLICE_BYTES = 1 << 20
HOT_GROUPS = 20_000
_PLACE_BITS = np.uint64(28)


def _first_digits(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """(first digit, document, start, number of suffixes, second digit) of each group of suffixes."""
    inner = depth - _REACH + 1
    count = len(data) - depth + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SpanHashes(data)
    places = np.arange(len(data) - inner + 1)
    digits = hashes.of(places, places + inner)
    # The place in the low bits keeps the first of equal hashes.
    least = (digits >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width = 1
    while width < _REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + depth <= offsets[document + 1]
    begins = np.ones(count, dtype=bool)
    begins[1:] = (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
    starts = np.flatnonzero(begins & inside)
    held = np.cumsum(inside)
    ends = np.append(np.flatnonzero(begins), count)
    ends = ends[np.searchsorted(ends, starts, "right")]
    sizes = held[ends - 1] - held[starts] + 1
    return (digits[chosen[starts]].view(np.int64), document[starts], starts - offsets[document[starts]], sizes,
            mixed(hashes.of(starts, starts + sizes + depth - 1) + sizes.astype(np.uint64)).view(np.int64))


def _suffixes(pieces: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, piece, place) of every ``depth``-byte string in the pieces."""
    data, offsets = flat_bytes(pieces)
    sizes = np.diff(offsets) - depth + 1
    piece = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = offsets[piece] + place
    return SpanHashes(data).of(at, at + depth), piece, place


def _runs(piece: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring places of one piece: (piece, first place, number of places)."""
    cut = np.flatnonzero((np.diff(piece) != 0) | (np.diff(place) != 1)) + 1
    first = np.concatenate([[0], cut]) if len(piece) else cut
    return piece[first], place[first], np.diff(np.append(first, len(piece)))


def _compare(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Third pass within first digits. Rows come sorted by digit; a digit's rows are compared
    when its last one has arrived."""
    waiting: list[pa.RecordBatch] = []

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes, piece, place = _suffixes(rows.column("piece"), depth)
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = times[which] > 1
        piece, place, size = _runs(piece[again], place[again])
        yield pa.RecordBatch.from_arrays([
            rows.column("doc").combine_chunks().take(pa.array(piece)),
            pa.array(rows.column("start").to_numpy()[piece] + place), pa.array(size)], names=["doc", "start", "size"])

    for batch in batches:
        if not batch.num_rows:
            continue
        digits = batch.column("digit").to_numpy()
        # All rows before the batch's last digit are complete.
        last = int(np.searchsorted(digits, digits[-1]))
        if last or (waiting and waiting[-1].column("digit")[-1].as_py() != digits[0]):
            yield from compared(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield from compared(pa.Table.from_batches(waiting))


def repeated_spans(keyed: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(doc, start, size): runs of ``size`` neighbouring places in a text at which a
    ``depth``-byte string starts that also starts elsewhere. ``keyed``: doc, a key of the
    row's content, and row, the document."""
    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            digit, row, start, size, second = _first_digits(data, offsets, depth)
            yield pa.RecordBatch.from_arrays([
                pa.array(digit), rows.column("doc").take(pa.array(row)), pa.array(start * _REACH + size - 1), pa.array(second)],
                names=["digit", "doc", "place", "second"])

    groups = keyed.select("doc", F.col("row.text").alias("text")).mapInArrow(
        dealt, "digit bigint, doc bigint, place bigint, second bigint")
    # Only digits that occur again go on. Their counts are stored, so that adaptive execution can
    # split the join where very many texts share a digit.
    folder = fresh_folder(keyed.sparkSession, "repeated-digits")
    groups.groupBy("digit").count().where("count > 1").write.parquet(folder)
    groups = groups.join(keyed.sparkSession.read.parquet(folder), "digit").checkpoint()
    size, start = F.col("place") % _REACH + 1, F.floor(F.col("place") / _REACH)
    seconds = groups.groupBy("digit", "second").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "place")).alias("one"), (F.max("count") > HOT_GROUPS).alias("hot"))
    whole = (groups.join(seconds.where("times > 1").select("digit", "second"), ["digit", "second"])
             .select("doc", start.alias("start"), size.cast("bigint").alias("size")))
    # Digits whose groups all agree need no third pass.
    several = seconds.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1")
    left = (seconds.join(several, "digit").select("one.doc", F.struct("digit", "hot", F.col("one.place").alias("place")).alias("group"))
            .groupBy("doc").agg(F.collect_list("group").alias("groups")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(_with_text(batches), limit=SLICE_BYTES):
            lists = rows.column("groups")
            groups, owner = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            places = groups.field("place").to_numpy()
            starts, sizes = places // _REACH, places % _REACH + depth
            pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                pa.py_buffer(ragged_take(data, offsets[owner] + starts, sizes))])
            yield pa.RecordBatch.from_arrays([
                groups.field("digit"), groups.field("hot"), rows.column("doc").take(pa.array(owner)), pa.array(starts), pieces],
                names=["digit", "hot", "doc", "start", "piece"])

    pieces = keyed.join(left, "doc").mapInArrow(cut, "digit bigint, hot boolean, doc bigint, start bigint, piece binary")
    third = (pieces.where("NOT hot").select("digit", "doc", "start", "piece").repartition("digit").sortWithinPartitions("digit")
             .mapInArrow(lambda batches: _compare(batches, depth), "doc bigint, start bigint, size bigint"))
    if groups.where(F.col("count") > HOT_GROUPS).isEmpty():
        return whole.unionByName(third)
    return whole.unionByName(third).unionByName(_spans_of_hot(pieces.where("hot"), depth))


def _spans_of_hot(pieces: DataFrame, depth: int) -> DataFrame:
    """Third pass for first digits too frequent to meet in one task: one row per suffix,
    counted before the shuffle."""
    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, piece, place = _suffixes(batch.column("piece"), depth)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), batch.column("doc").take(pa.array(piece)),
                pa.array(batch.column("start").to_numpy()[piece] + place)], names=["hash", "doc", "start"])

    rows = pieces.mapInArrow(strings, "hash bigint, doc bigint, start bigint")
    again = rows.groupBy("hash").count().where("count > 1").select("hash")
    return rows.join(again, "hash").select("doc", "start", F.lit(1).cast("bigint").alias("size"))


def _with_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("text", batch.column("row").field("text"))


def _cut_out(docs: DataFrame, depth: int, finish, layout: str) -> DataFrame:
    """Hand ``finish`` the rows of each slice with the bytes that stay, where each document's
    start among them, and its counts of bytes, removed bytes and removed runs."""
    # Rows of equal content share a key, and their spans; it never leaves this function.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("row"))
    spans = (repeated_spans(keyed, depth).groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans")))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(_with_text(batches), limit=SLICE_BYTES):
            lists = rows.column("spans")
            found, owner = lists.flatten(), np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy())
            begin = offsets[owner] + found.field("start").to_numpy()
            end = begin + found.field("size").to_numpy() + depth - 1
            size = len(data) + 1
            covered = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
            starts = covered.copy()
            starts[1:] &= ~covered[:-1]
            inner = offsets[offsets < len(data)]
            starts[inner] = covered[inner]
            kept = offsets - np.concatenate([[0], np.cumsum(covered)])[offsets]
            yield finish(rows.column("row"), data[~covered], kept, np.diff(offsets), per_document(covered, offsets), per_document(starts, offsets))

    return keyed.join(spans, "doc", "left").mapInArrow(remove, layout)


def remove_repeated_passages(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``docs`` without the bytes that lie in a ``depth``-byte string occurring more than once.

    All copies go, in the same document or another; strings are judged on the texts as they
    come. Where a passage ends inside a character, the rest of the character goes too. A text
    shorter than ``depth`` bytes, empty or NULL stays as it is. Rows may repeat: each counts
    as a document. Columns other than doc_id and text may have any names.
    """
    def finish(row, data, kept, *_counts) -> pa.RecordBatch:
        whole = data.tobytes()
        texts = [whole[a:b].decode("utf-8", "ignore") if valid else None
                 for valid, a, b in zip(row.field("text").is_valid().to_pylist(), kept, kept[1:])]
        columns = [pa.array(texts, pa.string()) if field.name == "text" else row.field(field.name) for field in row.type]
        return pa.RecordBatch.from_arrays(columns, names=[field.name for field in row.type])

    return _cut_out(docs, depth, finish, docs.schema)


def passage_digests(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Per document what ``remove_repeated_passages`` does to its bytes: doc_id, n_bytes,
    n_removed, n_spans (runs removed) and kept_sha256 (of the bytes that stay, whole
    characters or not). A NULL text counts as empty."""
    def finish(row, data, kept, sizes, removed, runs_removed) -> pa.RecordBatch:
        whole = data.tobytes()
        digests = [hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(kept, kept[1:])]
        return pa.RecordBatch.from_arrays([row.field("doc_id"), *map(pa.array, (sizes, removed, runs_removed, digests))],
                                          names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _cut_out(docs.select("doc_id", "text"), depth, finish,
                    f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document of a data folder without passages of 200 bytes that occur again."""
    return passage_digests(read_table(spark, data_dir, "documents"))
