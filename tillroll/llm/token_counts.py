"""Token counts per document without keeping token ids.

A text's token count is the sum over its pre-tokens (words with the spaces before
them). Each distinct pre-token of a batch is segmented into pieces once; the counts
are then joined to the pre-tokens of every document by their dictionary index and
summed. Words repeat so much that only a small part of the text reaches the tokenizer.
No shuffle is needed, and a lost task is simply run again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import distinct_segments, segments, text_slices
from tillroll.llm.word_memo import WordMemo
from tillroll.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


class _PieceCounter:
    """Piece counts of a SentencePiece model, per distinct pre-token."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self._model = SentencePieceProcessor(model_file=model_path)
        settings = sentencepiece_model_pb2.ModelProto()
        settings.ParseFromString(self._model.serialized_model_proto())
        rules = settings.normalizer_spec
        # A text may be cut before a space if no piece has one after another character,
        # and if normalising leaves spaces alone.
        self._splits = (not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                        and rules.add_dummy_prefix and not any(re.search("[^▁]▁", p.piece) for p in settings.pieces))
        self._memo = WordMemo(lambda words: [len(ids) for ids in self._model.encode(words, num_threads=1)])

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each document."""
        if self._splits:
            data, bounds, first = _pre_tokens(data, offsets)
        else:
            bounds, first = segments(data, np.zeros(0, np.int64), offsets)
        index, distinct = distinct_segments(data, bounds)
        pieces = np.array(self._memo.results(distinct.to_pylist()), dtype=np.int64)
        sums = np.concatenate([[0], np.cumsum(pieces[index])])
        return sums[first[1:]] - sums[first[:-1]]


def _pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut before the first space of each run of spaces. That space is taken out, as the
    model puts one before whatever it is given. U+2581 reads as a space too, so a space
    after its last byte is no place to cut."""
    cut = data == 0x20
    cut[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
    # A space that opens or closes a text has no word to belong to.
    cut[offsets[:-1][offsets[:-1] < len(data)]] = False
    cut[offsets[1:][offsets[1:] > 0] - 1] = False
    places = np.flatnonzero(cut)
    removed = np.concatenate([[0], np.cumsum(cut)])
    kept_offsets = offsets - removed[offsets]
    bounds, first = segments(data[~cut], places - np.arange(len(places)), kept_offsets)
    return data[~cut], bounds, first


@lru_cache(maxsize=2)
def _piece_counter(model_path: str) -> _PieceCounter:
    return _PieceCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row's whole text.

    Counts equal ``SentencePieceProcessor.encode`` without begin and end tokens. A NULL
    or empty text has no bytes and no tokens. Rows are counted one by one, so repeated
    rows and NULL ids stay as they are; other columns are not read. ``model_path`` must
    exist on every executor.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _piece_counter(model_path)
        for rows, data, offsets in text_slices(batches):
            tokens = counter.counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                names=["id", "n_bytes", "n_tokens", "over_limit"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    counted = chosen.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents of a data folder, with the model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), model)
