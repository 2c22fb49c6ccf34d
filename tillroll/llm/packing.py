"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing: the longest pieces go first, each into the open sequence it fits
most tightly. Pieces of equal length are interchangeable, so the packing is worked out
on the number of pieces of each length: a table no longer than the capacity, however
large the corpus is. A segment tree over remaining capacities finds the tightest open
sequences, and whole runs of equal sequences are filled at a time. The resulting plan
is joined back to the pieces by their length and their rank among pieces of that length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import distinct_segments, ragged_take, segments, text_slices
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PIECES_PER_BUCKET = 20_000
# Texts are encoded this many bytes at a time, and words beyond this length by the slower encoder,
# as the faster one cannot read very long runs of white space.
SLICE_BYTES = 4 << 20
LONG_WORD = 1000
# How byte-level BPE tokenizers split a text into pre-tokens.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _Encoder:
    """Token ids of whole texts, each distinct word encoded once."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings.get("pre_tokenizer") or {}
        # Byte-level pre-tokens take at most one leading space, so texts may be cut at single white space.
        self._splits = (before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
                        and not settings.get("normalizer") and not settings.get("post_processor")
                        and not any(" " in token["content"] or token["lstrip"] or token["rstrip"] or token["single_word"]
                                    for token in settings["added_tokens"]))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = _ranked_encoding(settings) if self._splits else None

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where each word's ids start among them, how many each word has)."""
        # A line break between words is a token of its own, so one call encodes them all.
        # Words whose own white space would run into it are encoded by themselves.
        apart = [self._ranked is None or len(word) > LONG_WORD or "\n" in word or word[-1:].isspace() or word[:2].isspace() for word in words]
        rows = np.array(apart, dtype=bool)
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alone = [coded.ids for coded in self._tokenizer.encode_batch_fast(
            [word for word, own in zip(words, apart) if own], add_special_tokens=False)]
        lengths[rows] = np.fromiter(map(len, alone), np.int64, len(alone))
        ids = np.fromiter(chain.from_iterable(alone), np.int64)
        starts[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        if len(alone) < len(words):
            joined = self._ranked.encode_to_numpy(
                "\n".join([*(word for word, own in zip(words, apart) if not own), ""]), allowed_special="all").astype(np.int64)
            breaks = np.flatnonzero(joined == self._ranked.encode_single_token("\n"))
            begins = np.concatenate([[0], breaks[:-1] + 1])
            starts[~rows], lengths[~rows] = len(ids) + begins, breaks - begins
            ids = np.concatenate([ids, joined])
        return ids, starts, lengths

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all documents, each followed by ``end_id``; where each document's ids start)."""
        cuts = _word_cuts(data) if self._splits else np.zeros(0, np.int64)
        bounds, first = segments(data, cuts, offsets)
        word, distinct = distinct_segments(data, bounds)
        ids, starts, lengths = self._encode_words(distinct.to_pylist())
        text_ids = ragged_take(ids, starts[word], lengths[word])
        ends = np.concatenate([[0], np.cumsum(lengths[word])])[first]
        return np.insert(text_ids, ends[1:], end_id), ends + np.arange(len(ends))


def _ranked_encoding(settings: dict):
    """The same encoding in tiktoken, which is several times faster on single words; None
    where the tokenizer's merges don't follow the order of its ids, as tiktoken assumes."""
    import tiktoken

    model = settings["model"]
    vocabulary = model["vocab"]
    merges = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merges != sorted(merges) or model.get("ignore_merges") or model.get("unk_token") or model.get("end_of_word_suffix"):
        return None
    # Byte-level vocabularies write each byte as one printable character: its own where it
    # has one, else the next from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in text): rank for text, rank in vocabulary.items() if text not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """Where single spaces start, and where single line breaks start and end. Single means
    other characters than white space on both sides; bytes that may belong to white space
    outside ASCII count as white space."""
    if len(data) < 4:
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data[2:-1] == 0x20) | (data[2:-1] == 0x0A)) + 2
    after, before, earlier = data[at + 1], data[at - 1], data[at - 2]
    clear = (after > 0x20) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
    clear &= (before > 0x20) & ~((before >= 0x80) & np.isin(earlier, (0xC2, 0x80, 0x81, 0x9A)))
    at = at[clear]
    return np.concatenate([at, at[data[at] == 0x0A] + 1])


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> _Encoder:
    return _Encoder(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut each document's token ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers) and ids. All pieces of a document are full except the first,
    which takes what is over. A NULL or empty text is one piece holding ``end_id`` alone.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            ids, starts = encoder.encode(data, offsets, end_id)
            totals = np.diff(starts)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = totals[row] - (pieces[row] - 1 - number) * capacity
            begins = np.maximum(0, ends - capacity)
            raw = ids.astype("<u4")
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(starts[row] + begins, starts[row] + ends)]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(begins),
                pa.array(ends - begins), pa.array(sums, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ends - begins)).astype(np.int32)),
                                         pa.array(ids.astype(np.int32)))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    chosen = docs.select("doc_id", "text")
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")


class _Capacities:
    """Segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def packing_plan(pieces_by_length: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of pieces.

    Returns (length, first_rank, last_rank, per_sequence, first_sequence, offset) rows: the
    pieces of that length with those ranks go, ``per_sequence`` at a time, into consecutive
    sequences, starting at ``offset`` in each.
    """
    plan, sequences, tree = [], 0, _Capacities(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs of (first sequence, how many)

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            runs.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(pieces_by_length, reverse=True):
        rank, left = 0, pieces_by_length[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                first, count = runs[room].pop()
                if not runs[room]:
                    tree.mark(room, False)
                each = room // length
            full = min(count, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, each, first, capacity - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                plan.append((length, rank, rank + left - 1, left, first + full, capacity - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, count - full)
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any other columns).

    Every piece gets a place; sequences are filled from 0 without gaps and hold at most
    ``capacity`` tokens. Ties between pieces of one length go by doc_id and piece, repeated
    rows in any order. ``pieces`` is read several times, so pass a table or a checkpoint.
    """
    by_length = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if by_length and max(by_length) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity} tokens")
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(by_length, capacity),
        "length bigint, first_rank bigint, last_rank bigint, per_sequence bigint, first_sequence bigint, plan_offset bigint")
    # Ranks are taken within buckets, and each bucket starts where the ones before it end,
    # so that no task has to hold all pieces of a frequent length.
    buckets = 1 + sum(by_length.values()) // PIECES_PER_BUCKET
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (dealt.groupBy("length", "bucket").count()
               .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    place = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("place", F.row_number().over(place) - 1)
              .join(earlier, ["length", "bucket"]).withColumn("rank", F.col("earlier") + F.col("place")))
    # The plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                         & ranked["rank"].between(plan["first_rank"], plan["last_rank"])).drop(plan["length"])
    step = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("plan_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"))


def _written_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' pieces, each with a ``piece_key`` of its own, from a table in the shared folder,
    so that texts are encoded once and a lost executor costs no more than its own tasks."""
    folder = fresh_folder(docs.sparkSession, "token-pieces")
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    pieces.withColumn("piece_key", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut all documents into pieces and pack them; one row per piece, with its ids and its place.

    Places are worked out from narrow rows and then joined to the ids, which are shuffled once
    at most. An empty table gives no rows.
    """
    pieces = _written_pieces(docs, tokenizer_path, capacity, end_id)
    places = pack(pieces.select("piece_key", "doc_id", "piece", "length"), capacity)
    return pieces.join(places.select("piece_key", "sequence_id", "offset"), "piece_key").drop("piece_key")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all documents of a data folder in sequences of 2048 tokens, with a checksum for
    the ids themselves; the tokenizer is in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = _written_pieces(read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS, END_OF_TEXT)
    return pack(pieces.drop("ids", "piece_key"))
