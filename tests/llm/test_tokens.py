"""Token counts, BPE round trips and packing against the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tillroll.llm import bpe_round_trip, packing, token_counts

# Made-up texts: odd white space, special strings, accents, long runs, control characters.
TEXTS = ["", " ", "  ", "a", "a b", " a  b\n\nc\t\td ", "x  y 　 z", "▁ a ▁▁ b▁ c", "it's we'll  don't 's",
         "<|endoftext|> hi<|endoftext|>there <s> </s>", "a" * 5000, "é ́x", "\x01 \x1c \x85 a", "ΑΣ ΑΣΑ",
         "日本語 テキスト 🙂 x", "1234 90a b", "a \n b \n\n  c", "...!!! ??? ###", "word " * 3000, None, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "a b")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, ids string")


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=str)


def test_counts_equal_the_library(spark, docs):
    model = SentencePieceProcessor(model_file=_file(token_counts.MODEL_FILE))
    want = [(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or "")), len(model.encode(r.text or "")) > 100)
            for r in docs.collect()]
    path = _file(token_counts.MODEL_FILE)
    assert _sorted(token_counts.count_tokens(docs, path, limit=100).collect()) == _sorted(want)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_round_trip_equals_the_library(spark, docs):
    path = _file(bpe_round_trip.TOKENIZER_FILE)
    tokenizer, want, digests = Tokenizer.from_file(path), [], []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), *texts))
        digests.append((row.doc_id, len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)))
    assert _sorted(bpe_round_trip.encode_and_decode(docs, path).collect()) == _sorted(want)
    assert _sorted(bpe_round_trip.round_trip_digests(docs, path).collect()) == _sorted(digests)


def test_packing_keeps_every_token_in_gapless_sequences(spark, docs):
    path = _file(packing.TOKENIZER_FILE)
    tokenizer, want = Tokenizer.from_file(path), []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        count = -(-len(ids) // 512)
        for piece in range(count):
            end = len(ids) - (count - 1 - piece) * 512
            start = max(0, end - 512)
            want.append((row.doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    packed = packing.pack_documents(docs, path, capacity=512).collect()
    assert _sorted(row[:5] for row in packed) == _sorted(want)
    filled = {}
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 512
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_very_long_white_space_inside_a_text_is_encoded(spark):
    path, text = _file(packing.TOKENIZER_FILE), "a" + " " * 2_000_000 + "b"
    pieces = packing.token_pieces(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), path).orderBy("piece").collect()
    assert [n for row in pieces for n in row.ids] == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0]


def test_plan_is_best_fit_decreasing():
    random = np.random.default_rng(5)
    for _ in range(30):
        capacity = int(random.integers(1, 60))
        lengths = random.integers(1, capacity + 1, int(random.integers(0, 300))).tolist()
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting)[1]] -= length
            else:
                rooms.append(capacity - length)
        plan = packing.packing_plan({n: lengths.count(n) for n in set(lengths)}, capacity)
        placed = [(first_sequence + k // each, offset + k % each * length, length)
                  for length, first, last, each, first_sequence, offset in plan for k in range(last - first + 1)]
        assert sorted(length for *_, length in placed) == sorted(lengths)
        assert len({sequence for sequence, *_ in placed}) == len(rooms)
        used: dict[int, int] = {}
        for sequence, offset, length in sorted(placed):
            assert used.get(sequence, 0) == offset
            used[sequence] = offset + length
        assert all(end <= capacity for end in used.values())
