"""BPE encoding and decoding that reuses the chunks documents share.

A rolling hash over the bytes cuts each text where the content says so, so the same
passage is cut alike in every document that holds it. Every distinct chunk of a batch
is encoded once. A cut may fall inside a word, where the two sides encode differently
from the whole: such a join is repaired by taking the word out of both chunks and
encoding it as one piece. White space ends every pre-token of these tokenizers, so the
repaired sequence equals the encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import distinct_segments, segments, text_slices, words
from tillroll.llm.word_memo import WordMemo
from tillroll.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_BYTES = 256
HASH_WINDOW = 8


class _ChunkCodec:
    """Encodes with a tokenizer that drops white space, and decodes as it does."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        splitters = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (settings.get("decoder") or settings.get("post_processor") or not splitters
                or splitters[0].get("behavior") != "Removed" or "\\s" not in splitters[0]["pattern"].get("Regex", "")):
            raise ValueError(f"{tokenizer_path}: only tokenizers that drop white space and have no decoder can be encoded by chunk")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordMemo(self._code_words)

    def _code_words(self, distinct: list[str]) -> list[tuple[int, str, str]]:
        ids = [coded.ids for coded in self._tokenizer.encode_batch_fast(distinct, add_special_tokens=False)]
        texts = self._tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [(len(own), " ".join(map(str, own)), text) for own, text in zip(ids, texts)]

    def code(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Per document: number of tokens, its ids and its decoded text, both joined by spaces."""
        starts, ends, _ = words(data, offsets)
        bounds, first_chunk = segments(data, _repaired_cuts(data, starts, ends), offsets)
        chunk, distinct = distinct_segments(data, bounds)
        counts, ids, decoded = self._code_chunks(distinct)
        sums = np.concatenate([[0], np.cumsum(counts[chunk])])
        return (sums[first_chunk[1:]] - sums[first_chunk[:-1]],
                _joined(ids, counts, chunk, first_chunk), _joined(decoded, counts, chunk, first_chunk))

    def _code_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """The same three results per distinct chunk, each distinct word coded once."""
        binary = chunks.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(binary) + 1]
        data = np.frombuffer(data, np.uint8)[:offsets[-1]] if len(binary) else np.zeros(0, np.uint8)
        starts, ends, first_word = words(data, offsets)
        # Words and the gaps between them alternate; only the words are looked up.
        bounds, _ = segments(data, np.concatenate([starts, ends]), offsets)
        piece, distinct = distinct_segments(data, bounds)
        word = piece[np.searchsorted(bounds, starts)]
        used = np.zeros(len(distinct), dtype=bool)
        used[word] = True
        word = (np.cumsum(used) - 1)[word]
        coded = self._memo.results(distinct.filter(pa.array(used)).to_pylist())
        counts = np.array([n for n, _, _ in coded], np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[word])])
        ids, decoded = (pa.array([own[k] for own in coded], pa.large_string()) for k in (1, 2))
        return (sums[first_word[1:]] - sums[first_word[:-1]],
                _joined(ids, counts, word, first_word), _joined(decoded, counts, word, first_word))


def _repaired_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cuts by rolling hash; one inside a word becomes two, around that word."""
    rolled = np.zeros(len(data), np.uint32)
    for back in range(min(HASH_WINDOW, len(data))):
        rolled[back:] = rolled[back:] * np.uint32(0x01000193) + data[:len(data) - back]
    cuts = np.flatnonzero((rolled * np.uint32(0x9E3779B1)) >> np.uint32(16) < 65536 // CHUNK_BYTES)
    if not len(starts):
        return cuts
    word = np.searchsorted(starts, cuts, "right") - 1
    inside = (word >= 0) & (cuts > starts[word]) & (cuts < ends[word])
    return np.concatenate([cuts[~inside], starts[word[inside]], ends[word[inside]]])


def _joined(texts: pa.Array, counts: np.ndarray, parts: np.ndarray, first: np.ndarray) -> pa.Array:
    """Join the texts of each run of parts by spaces; parts without tokens add nothing."""
    with_tokens = counts[parts] > 0
    before = np.concatenate([[0], np.cumsum(with_tokens)])
    lists = pa.ListArray.from_arrays(pa.array(before[first], pa.int32()), texts.take(pa.array(parts[with_tokens])))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=2)
def _codec(tokenizer_path: str) -> _ChunkCodec:
    return _ChunkCodec(tokenizer_path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) of every row's whole text.

    ``ids`` holds the decimal token ids joined by single spaces, ``decoded`` the text the
    tokenizer gives back for them; both equal the tokenizer's own results on the whole
    text, without added special tokens. A NULL, empty or blank text has no tokens and
    two empty texts. Repeated rows and NULL ids stay as they are; other columns are not
    read. ``tokenizer_path`` must exist on every executor.
    """
    return _coded(docs, tokenizer_path, id_column, text_column, digests=False)


def round_trip_digests(docs: DataFrame, tokenizer_path: str,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): ``encode_and_decode`` with digests in
    place of the texts, taken where these are made so that they are never shipped."""
    return _coded(docs, tokenizer_path, id_column, text_column, digests=True)


def _coded(docs: DataFrame, tokenizer_path: str, id_column: str, text_column: str, digests: bool) -> DataFrame:
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for rows, data, offsets in text_slices(batches):
            tokens, *texts = codec.code(data, offsets)
            texts = [_digests(column) if digests else column.cast(pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(tokens), *texts], names=["id", "n_tokens", *names])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    coded = chosen.mapInArrow(code, f"id {id_type}, n_tokens bigint, {names[0]} string, {names[1]} string")
    return coded.withColumnRenamed("id", id_column)


def _digests(column: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text).hexdigest() for text in column.cast(pa.large_binary()).to_pylist()], pa.string())


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and decoded text, with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer)
