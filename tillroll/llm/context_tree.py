"""How likely a text is under a model learnt from other texts: context-tree weighting over bytes.

A text is a run of words, each closed by a byte of its own, and an end. Every byte is predicted
as a few binary decisions, each of which halves the bytes that are left by weight, so common
letters take few. For each decision there is a tree of contexts: none, the text's language, then
also the last one, two and three bytes, and all of the word so far. Each context has a Krichevsky-Trofimov
estimate from the training texts, and the estimates of all depths are mixed by how well each
depth foretold those texts (the weights of context-tree weighting, worked out from counts).
Contexts don't reach back beyond the start of a word, so each distinct word is scored once.

Words are kept in byte order and dealt by their first three bytes. There the words that share a
beginning stand next to each other, and the deepest contexts never leave their task. The upper
part of the tree, at most 2^24 contexts of three bytes a language, is worked out on its own.
A text's probability includes that of its language, so it holds for the text as such.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import SpanHashes, distinct_segments, flat_bytes, mixed, per_document, text_slices, word_bytes, words
from tillroll.plans.workspace import fresh_folder
from tillroll.sources.tables import read_table

END = "\n"
# Words at work at a time, and how many of the most frequent words every task knows by heart.
BLOCK_WORDS = 1 << 14
COMMON_WORDS = 1 << 19
# Bytes of text at a time when words are counted, and when texts are scored, which takes more memory a byte.
COUNT_BYTES, SCORE_BYTES = 4 << 20, 1 << 20
_START = 0x20
# Languages are numbered by a hash. Two that share a number share their contexts.
LANGUAGES = 1 << 16
_TABLE = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HALVES = np.concatenate([[0], np.cumsum(np.log(np.arange(_TABLE) + 0.5))])
_WHOLES = np.concatenate([[0], np.cumsum(np.log(np.arange(_TABLE) + 1.0))])


def _log_rising(start: float, table: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log(start * (start + 1) * ... * (start + n - 1)): from a table, beyond it by Stirling's series."""
    small = table[np.minimum(n, _TABLE).astype(np.int64)]
    if n.max(initial=0) <= _TABLE:
        return small
    x, y = n + start, _TABLE + start
    series = (x - 0.5) * np.log(x) - x + 1 / (12 * x) - ((y - 0.5) * np.log(y) - y + 1 / (12 * y))
    return np.where(n > _TABLE, table[_TABLE] + series, small)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones, in any order."""
    return _log_rising(0.5, _HALVES, zeros) + _log_rising(0.5, _HALVES, ones) - _log_rising(1.0, _WHOLES, zeros + ones)


def balanced_splits(uses: np.ndarray) -> np.ndarray:
    """How each byte is told by yes-or-no questions "is it at least s?", for the number of uses of all 256 bytes.

    Row k holds, for each byte, the s of its question k, or 0 if it is known by then.
    """
    weight = np.append(0, np.cumsum(uses / max(uses.sum(), 1) + 1e-6))
    rows, ranges = [], [(0, 256)]
    while ranges:
        row, further = np.zeros(256, np.int64), []
        for low, high in ranges:
            split = low + 1 + int(np.abs(2 * weight[low + 1:high] - weight[low] - weight[high]).argmin())
            row[low:high] = split
            further += [part for part in ((low, split), (split, high)) if part[1] - part[0] > 1]
        rows.append(row)
        ranges = further
    return np.array([*rows, np.zeros(256)], np.int64)


def _decisions(splits: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray,
               language: np.ndarray) -> Iterator[tuple]:
    """All binary decisions of words in byte order, one position and question at a time.

    Yields (the words that take it, the context each of them is in, their answers, and
    per context: whether it is the word's whole beginning beyond three bytes, its key among the
    contexts of three bytes, how many zeros and ones the training texts have there).
    """
    def starts_new(group: np.ndarray) -> np.ndarray:
        return np.append(True, group[1:] != group[:-1])

    at, group = np.arange(len(starts)), language
    last = np.full(len(starts), _START, np.int64)
    for position in range(int(lengths.max(initial=-1)) + 1):
        long = lengths[at] >= position
        at, group, last = at[long], group[long], last[long]
        inside = lengths[at] > position
        byte = np.zeros(len(at), np.int64)
        byte[inside] = data[starts[at[inside]] + position]
        # Words in question: where they are in ``at``, and which of them share a context.
        asked, context = np.arange(len(at)), np.cumsum(starts_new(group)) - 1
        for row in splits:
            split = row[byte[asked]]
            if not split.all():
                asked, context, split = asked[split > 0], context[split > 0], split[split > 0]
                if not len(asked):
                    break
            new = starts_new(context)
            first, context = np.flatnonzero(new), np.cumsum(new) - 1
            answer = byte[asked] >= split
            n = counts[at[asked]]
            ones = np.add.reduceat(n * answer, first)
            key = language[at[asked[first]]] << 32 | last[asked[first]] << 8 | split[first]
            yield at[asked], context, answer, position > 2, key, np.add.reduceat(n, first) - ones, ones
            context = 2 * context + answer
        group = np.cumsum(starts_new(group) | starts_new(byte))
        last = (last << 8 | byte) & 0xFFFFFF


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, tuple]]:
    """Words of a language in byte order, in blocks that keep words with the same first three bytes together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < BLOCK_WORDS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        heads, language = table["head"].to_numpy(zero_copy_only=False), table["language"].to_numpy()
        cut = int(np.flatnonzero(np.append(True, (heads[1:] != heads[:-1]) | (language[1:] != language[:-1])))[-1])
        if cut:
            yield _block(table.slice(0, cut))
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield _block(pa.Table.from_batches(held).combine_chunks())


def _block(table: pa.Table) -> tuple[pa.Table, tuple]:
    data, offsets = flat_bytes(table["word"])
    return table, (data, offsets[:-1], np.diff(offsets), table["n"].to_numpy(), table["language"].to_numpy())


def _sum_contexts(splits: np.ndarray) -> Callable:
    """Per context of three bytes: zeros, ones, and the log probability that the contexts below it give."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches):
            found = [(key, zeros, ones, log_estimate(zeros, ones) if deep else np.zeros(len(zeros)))
                     for _, _, _, deep, key, zeros, ones in _decisions(splits, *block)]
            table = pa.table([np.concatenate(part) for part in zip(*found)], names=["key", "zeros", "ones", "below"])
            summed = table.group_by("key", use_threads=False).aggregate([("zeros", "sum"), ("ones", "sum"), ("below", "sum")])
            for batch in summed.select(["key", "zeros_sum", "ones_sum", "below_sum"]).combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays(batch.columns, names=["key", "zeros", "ones", "below"])
    return add_up


def _count_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often distinct words use each byte; each also uses the byte that closes it."""
    uses = np.zeros(256, np.int64)
    for batch in batches:
        uses += np.bincount(flat_bytes(batch.column("word"))[0], minlength=256)
        uses[0] += len(batch)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(uses)], names=["byte", "uses"])


def upper_mix(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(share of a one that contexts of up to three bytes give, weight left to the word's whole beginning), by ``key``."""
    context = key >> 8 & 0xFFFFFF
    # A context that reaches back to the start of the word has none below it.
    leaf = ((context & 0xFF) == _START) | ((context >> 8 & 0xFF) == _START) | ((context >> 16) == _START)
    levels, upward = [], None
    # What is kept of the key: the language and fewer and fewer bytes, at last the question alone.
    for kept in (None, -1 << 32 | 0xFFFFFF, -1 << 32 | 0xFFFF, -1 << 32 | 0xFF, 0xFF):
        if kept is not None:
            key, upward = np.unique(key & kept, return_inverse=True)
            zeros, ones, below = (np.bincount(upward, part, len(key)) for part in (zeros, ones, weighted))
            leaf = np.zeros(len(key), bool)
        own = log_estimate(zeros, ones)
        weighted = np.where(leaf, own, np.logaddexp(own, below) - np.log(2))
        weight = np.where(leaf, 1.0, 1 / (1 + np.exp(np.clip(below - own, -700, 700))))
        levels.append((weight, (ones + 0.5) / (zeros + ones + 1), upward))
    one, left = np.zeros(len(key)), np.ones(len(key))
    for k, (weight, estimate, _) in reversed(list(enumerate(levels))):
        one, left = one + left * weight * estimate, left * (1 - weight)
        if k:
            one, left = one[levels[k][2]], left[levels[k][2]]
    return one, left


def _score_words(splits: np.ndarray, key: np.ndarray, one: np.ndarray, left: np.ndarray) -> Callable:
    """Adds to each word its log10 probability."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, block in _blocks(batches):
            total = np.zeros(len(table))
            for at, context, answer, deep, wanted, zeros, ones in _decisions(splits, *block):
                place = np.searchsorted(key, wanted)
                likely = one[place] + left[place] * (ones + 0.5) / (zeros + ones + 1) if deep else one[place]
                total[at] += np.log10(np.where(answer, likely[context], 1 - likely[context]))
            yield from table.select(["language", "word", "n", "uses", "n_all", "leads"]).append_column("score", pa.array(total)).combine_chunks().to_batches()
    return score


def _slices(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[tuple]:
    """(rows, bytes of all words on end, where each word starts, first word of each document)."""
    for rows, data, offsets in text_slices(batches, limit=limit):
        starts, ends, first = words(data, offsets)
        yield rows, _LOWER[word_bytes(data)], np.append(0, np.cumsum(ends - starts)), first


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``language, word, n, uses``: how often each word stands in training texts, and in all, per slice of text and language."""
    for rows, data, bounds, first in _slices(batches, COUNT_BYTES):
        trains = ~rows.column("held_out").to_numpy(zero_copy_only=False)
        languages, own = np.unique(rows.column("language").to_numpy(), return_inverse=True)
        word, distinct = distinct_segments(data, bounds)
        # The end is one more word, once in every text.
        distinct = pa.array([*distinct.to_pylist(), END], pa.string())
        word = np.append(word, np.full(len(own), len(distinct) - 1))
        text = np.append(np.repeat(np.arange(len(own)), np.diff(first)), np.arange(len(own)))
        pair, place, uses = np.unique(own[text] * len(distinct) + word, return_inverse=True, return_counts=True)
        n = np.bincount(place, trains[text], len(pair)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(languages[pair // len(distinct)]), distinct.take(pa.array(pair % len(distinct))),
                                          pa.array(n), pa.array(uses)], names=["language", "word", "n", "uses"])


def score_vocabulary(counted: DataFrame) -> DataFrame:
    """Add ``score``, the log10 probability of each word in its language, to a stored table of ``language, word, n``
    and other counts."""
    uses = np.zeros(256, np.int64)
    for row in counted.select("word").mapInArrow(_count_bytes, "byte bigint, uses bigint").groupBy("byte").agg(F.sum("uses").alias("uses")).collect():
        uses[row.byte] = row.uses
    splits = balanced_splits(uses)
    head = F.substring(F.col("word").cast("binary"), 1, 3)
    dealt = counted.withColumn("head", F.hex(head)).repartition("language", "head").sortWithinPartitions("language", "word")
    contexts = (dealt.mapInArrow(_sum_contexts(splits), "key bigint, zeros bigint, ones bigint, below double")
                .groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))).toArrow()
    key, *sums = (contexts[name].to_numpy() for name in ("key", "zeros", "ones", "below"))
    order = np.argsort(key)
    one, left = upper_mix(key[order], *(part[order] for part in sums))
    return dealt.mapInArrow(_score_words(splits, key[order], one, left),
                            "language bigint, word string, n bigint, uses bigint, n_all bigint, leads boolean, score double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts by a model learnt from those that are not ``held_out``.

    Columns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (those that training texts
    have), ``train_tokens``, ``base_score`` (log10 probability by single words, with one added to each
    count) and ``score`` (log10 probability by context-tree weighting). Texts are lower-cased (A to Z)
    and have a language ``lang``, which may be NULL. A NULL or empty text is an end alone; repeated
    rows are scored each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64("lang"), F.lit(LANGUAGES)).alias("language"))
    counted, scored, placed = (fresh_folder(spark, name) for name in ("word-counts", "word-scores", "text-scores"))
    same_word = Window.partitionBy("word")
    (texts.mapInArrow(_count_words, "language bigint, word string, n bigint, uses bigint").repartition("word").groupBy("language", "word")
     .agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
     # Counts over all languages; one row of each word leads, so that words can be counted once.
     .select("*", F.sum("n").over(same_word).alias("n_all"), (F.min("language").over(same_word) == F.col("language")).alias("leads"))
     .write.parquet(counted))
    score_vocabulary(spark.read.parquet(counted)).write.parquet(scored)
    known = spark.read.parquet(scored)
    train_tokens, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if((F.col("n_all") > 0) & F.col("leads"))).first()

    # Common words are looked up in place; only the others are joined.
    common = known.orderBy(F.desc("uses"), "language", "word").limit(COMMON_WORDS).toArrow()
    data, offsets = flat_bytes(common["word"])
    hashes = mixed(SpanHashes(data).of(offsets[:-1], offsets[1:]) + common["language"].to_numpy().astype(np.uint64))
    order = np.argsort(hashes)
    hashes, n, score = hashes[order], common["n_all"].to_numpy()[order], common["score"].to_numpy()[order]
    # Every text has an end, and its language is as likely as it is frequent among training texts.
    ends = known.where(F.col("word") == END).select("language", "n", "n_all", "score").collect()
    end_n = ends[0]["n_all"] if ends else 0
    end_score = {row["language"]: row["score"] + float(np.log10((row["n"] + 1 / LANGUAGES) / (end_n + 1))) for row in ends}

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds, first in _slices(batches, SCORE_BYTES):
            language = rows.column("language").to_numpy()
            own = mixed(SpanHashes(data).of(bounds[:-1], bounds[1:]) + np.repeat(language, np.diff(first)).astype(np.uint64))
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            found = hashes[place] == own
            sums = [per_document(np.where(found, part[place], 0), first) for part in (n > 0, np.log10(n + 1.0), score)]
            rare = np.flatnonzero(~found)
            texts = pa.array([data[bounds[k]:bounds[k + 1]].tobytes() for k in rare], pa.binary()).cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), texts)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("held_out"), rows.column("language"), pa.array(np.diff(first) + 1),
                pa.array(sums[0].astype(np.int64) + (end_n > 0)), pa.array(sums[1] + np.log10(end_n + 1.0)),
                pa.array(sums[2] + np.array([end_score[number] for number in language.tolist()])), lists],
                names=["doc_id", "held_out", "language", "n_tokens", "n_known", "base", "score", "rare"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    (texts.mapInArrow(add_up, f"doc_id {id_type}, held_out boolean, language bigint, n_tokens bigint, n_known bigint, base double, "
                              "score double, rare array<string>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(placed))
    rows = spark.read.parquet(placed)
    rare = (rows.select("row", "language", F.explode("rare").alias("word")).join(known, ["language", "word"]).groupBy("row")
            .agg(F.count_if(F.col("n_all") > 0).alias("more_known"), F.sum(F.log10(F.col("n_all") + 1)).alias("more_base"),
                 F.sum("score").alias("more")))
    nothing = F.lit(0)
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", nothing)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", nothing) - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more", nothing)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of a data folder; about a seventh of them, drawn by their ids, are not learnt from."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return score_texts(read_table(spark, data_dir, "documents"), number % 7 == 2)
