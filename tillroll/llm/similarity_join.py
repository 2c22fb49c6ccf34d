"""Linking documents whose word n-grams overlap by a given share (Jaccard similarity).

Texts with equal n-gram sets collapse into one first. MinHash bands then deal the rest into
groups that can hold similar sets; a pair at the threshold is missed with a probability under
one in a billion. Each group is searched with a signature tree: its nodes hold the OR of their
members' token bitmaps and their range of sizes, and two nodes are compared further only if
their members could overlap enough. Pairs that survive are decided on the exact sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.text_bytes import SpanHashes, mixed, text_slices, words
from tillroll.sources.tables import read_table

GROUP_SHINGLES = 4_000_000
MISS_PROBABILITY = 1e-9
SLICE_BYTES = 2 << 20
_BITMAP_BITS = 1024
_LEAF = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's ``length``-word sequences, A-Z in lower case.

    A document with fewer words has one: all its words."""
    starts, ends, first = words(data, offsets)
    each = SpanHashes(_LOWER[data]).of(starts, ends)
    whole = np.zeros(max(0, len(each) - length + 1), np.uint64)
    for word in range(length):
        whole = mixed(whole) + each[word:len(each) - length + 1 + word] if len(whole) else whole
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            found = np.sort(whole[a:b - length + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            short = np.full(1, b - a, np.uint64)
            for word in each[a:b]:
                short = mixed(short) + word
            sets.append(short[:int(b > a)])
    return sets


def _bands(threshold: float) -> tuple[int, int]:
    """(bands, hashes per band) that miss a pair at the threshold with MISS_PROBABILITY at most."""
    if threshold >= 1:
        return 1, 1
    per_band = max(1, min(8, int(math.log(0.25) / math.log(threshold))))
    return math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-threshold ** per_band)), per_band


def _band_keys(sets: list[np.ndarray], bands: int, per_band: int) -> np.ndarray:
    """One key per set and band; sets must not be empty."""
    random = np.random.default_rng(11)
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for _ in range(per_band):
            flip, factor = random.integers(0, 1 << 63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((flat ^ flip) * (factor | np.uint64(1)), first)
            keys[:, band] = mixed(keys[:, band] + np.uint64(band)) + least
    return keys


class SignatureTree:
    """Sets in order of size; every node covers a run of them twice as long as its children's."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(own) for own in sets], np.int64)
        # Among equal sizes, similar sets tend to share their least hash.
        self.order = np.lexsort(([own[0] for own in sets], sizes))
        self.sets, self.sizes = [sets[k] for k in self.order], sizes[self.order]
        bitmaps = np.zeros((len(sets), _BITMAP_BITS // 8), np.uint8)
        for row, own in zip(bitmaps, self.sets):
            bits = np.zeros(_BITMAP_BITS, bool)
            bits[own % np.uint64(_BITMAP_BITS)] = True
            row[:] = np.packbits(bits)
        self.bitmaps = bitmaps.view(np.uint64)
        # Tokens beyond the first on a bit: an overlap exceeds the common bits by no more.
        self.excess = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        starts = np.arange(0, len(sets), _LEAF)
        levels = [(np.bitwise_or.reduceat(self.bitmaps, starts), np.minimum.reduceat(self.sizes, starts),
                   np.maximum.reduceat(self.sizes, starts), np.maximum.reduceat(self.excess, starts))]
        while len(levels[-1][0]) > 1:
            low, pairs = levels[-1], np.arange(0, len(levels[-1][0]), 2)
            levels.append(tuple(combine.reduceat(column, pairs) for combine, column in
                                zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), low)))
        self.levels = levels

    def _may_link(self, level: int, a: int, b: int, threshold: float) -> bool:
        bits, least, most, excess = self.levels[level]
        if most[a] < threshold * least[b] or most[b] < threshold * least[a]:
            return False
        overlap = int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(excess[a], excess[b])
        return overlap * (1 + threshold) >= threshold * (least[a] + least[b]) - 1e-6

    def links(self, percent: int, known: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of sets that link and, with the components ``known`` so far, connect all that
        links connect; pairs already connected are not compared."""
        threshold, found = percent / 100, []
        group = np.unique(known, return_inverse=True)[1][self.order]
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            width = _LEAF << level
            own, other = group[a * width:(a + 1) * width], group[b * width:(b + 1) * width]
            if (own == own[0]).all() and (other == own[0]).all() or a != b and not self._may_link(level, a, b, threshold):
                continue
            if level:
                count = len(self.levels[level - 1][0])
                children = {(min(x, y), max(x, y)) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1) if max(x, y) < count}
                # Neighbours come off the stack first: they connect most.
                stack += [(level - 1, x, y) for x, y in sorted(children, key=lambda pair: pair[0] - pair[1])]
                continue
            rows, columns = slice(a * width, (a + 1) * width), slice(b * width, (b + 1) * width)
            common = np.bitwise_count(self.bitmaps[rows, None] & self.bitmaps[None, columns]).sum(axis=2, dtype=np.int64)
            common += np.minimum(self.excess[rows, None], self.excess[None, columns])
            common = np.minimum(common, np.minimum(self.sizes[rows, None], self.sizes[None, columns]))
            union = self.sizes[rows, None] + self.sizes[None, columns] - common
            for x, y in zip(*np.nonzero(100 * common >= percent * union)):
                x, y = int(x) + a * width, int(y) + b * width
                if x < y and group[x] != group[y]:
                    shared = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                    if 100 * shared >= percent * (len(self.sets[x]) + len(self.sets[y]) - shared):
                        found.append((int(self.order[x]), int(self.order[y])))
                        group[group == group[y]] = group[x]
        return found


def link_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link if their sets of ``shingle_words``-word sequences have a Jaccard
    similarity of ``percent`` hundredths or more. component_id is the least doc_id that links
    lead to. Texts that are NULL or have no words link with nothing. Rows may repeat; rows with a
    NULL doc_id take part and belong to the component they link with, if any.
    """
    placed = _placed_in_components(docs, shingle_words, percent)
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _placed_in_components(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, doc, n_shingles, component) for every row. ``doc`` is a key of its doc_id and
    text; the component is NULL for texts without words."""
    bands, per_band = _bands(percent / 100)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(data, offsets, shingle_words)
            sizes = np.array([len(own) for own in sets])
            names, keys = np.zeros(len(sets), np.uint64), np.zeros((len(sets), bands), np.uint64)
            filled = np.flatnonzero(sizes)
            if len(filled):
                full = [sets[k] for k in filled]
                names[filled] = mixed(np.array([mixed(own).sum() for own in full], np.uint64) + sizes[filled].astype(np.uint64))
                keys[filled] = _band_keys(full, bands, per_band)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), pa.array(sizes.astype(np.int64)),
                                              pa.array(names.view(np.int64)), lists], names=["doc_id", "doc", "n_shingles", "same", "bands"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = rows.mapInArrow(sign, f"doc_id {id_type}, doc bigint, n_shingles bigint, same bigint, bands array<bigint>").checkpoint()
    filled = signed.where("n_shingles > 0")
    keys = filled.select("same", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("same").alias("least"), F.max("same").alias("most")).where("least != most")
    groups = components(keys.join(shared, "key").select(F.col("same").alias("a"), F.col("least").alias("b")))

    found = components(_tree_links(rows, filled, groups, shingle_words, percent))
    return signed.drop("bands").join(found.withColumnRenamed("node", "same"), "same", "left").select(
        "doc_id", "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "same")).alias("component"))


def _tree_links(rows: DataFrame, filled: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between distinct sets that connect all that links connect.

    Groups are searched with signature trees. One with more than GROUP_SHINGLES shingles is dealt
    into parts, so that a task holds a bounded number of sets. What the parts' own links leave
    apart from the group's largest component is then compared with every part. The work so grows
    with the group where one template made most of it, and no pair goes unchecked."""
    members = (filled.groupBy("same").agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("size"))
               .join(groups.withColumnRenamed("node", "same"), "same").withColumnRenamed("component", "group").checkpoint())
    # Stored, as adaptive execution can't split a join with an aggregate on the same key.
    parts = members.groupBy("group").agg(F.ceil(F.sum("size") * 2 / GROUP_SHINGLES).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") < 3, 1).otherwise(F.col("parts"))).checkpoint()
    members = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("same"), "parts"))

    links = _searched(rows, _within_parts(members), shingle_words, percent)
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    links = links.checkpoint()
    joined = components(links).select(F.col("node").alias("same"), F.col("component").alias("known"))
    large = large.join(joined, "same", "left").withColumn("known", F.coalesce("known", "same")).checkpoint()
    return links.unionByName(_searched(rows, _across_parts(large), shingle_words, percent))


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)


def _within_parts(members: DataFrame) -> DataFrame:
    """Search each part by itself. About an eighth of a part's size is sets that all parts of the
    group hold; they connect what the parts find."""
    shared = (F.col("parts") > 1) & (F.pmod(F.xxhash64(F.lit(1), "same"), 8 * F.col("parts")) == 0)
    parts = F.when(shared, _numbers("parts")).otherwise(F.array("part"))
    return members.select("doc", "same", "size", F.col("same").alias("known"),
                          F.transform(parts, lambda part: F.xxhash64("group", part)).alias("searches"))


def _across_parts(members: DataFrame) -> DataFrame:
    """Search the sets outside their group's largest component (``known``) with each part."""
    sizes = members.groupBy("group", "known").agg(F.sum("size").alias("size"))
    apart = (sizes.groupBy("group").agg(F.max_by("known", F.struct("size", "known")).alias("largest"), (F.sum("size") - F.max("size")).alias("rest"))
             .where("rest > 0").select("group", "largest", F.ceil(F.col("rest") * 2 / GROUP_SHINGLES).alias("bundles")).checkpoint())
    bundle = F.pmod(F.xxhash64(F.lit(2), "same"), "bundles")
    met = F.transform(_numbers("bundles"), lambda other: F.xxhash64("group", "part", other))
    meets = F.when(F.col("known") == F.col("largest"), F.array().cast("array<bigint>")).otherwise(
        F.transform(_numbers("parts"), lambda part: F.xxhash64("group", part, bundle)))
    return members.join(apart, "group").select("doc", "same", "size", "known", F.array_union(met, meets).alias("searches"))


def _searched(rows: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) found among the ``members`` (doc, same, size, known, searches) of each search."""
    members = members.checkpoint()
    total = members.agg(F.sum(F.col("size") * F.size("searches"))).first()[0] or 0
    tasks = 1 + total // GROUP_SHINGLES * 4

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            sets = [own.tobytes() for own in shingle_sets(data, offsets, shingle_words)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("same", "known", "searches")), pa.array(sets, pa.binary())],
                                             names=["same", "known", "searches", "shingles"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("search")
        names, known, searches = (table.column(name).to_numpy() for name in ("same", "known", "search"))
        sets = [np.frombuffer(own, np.uint64) for own in table.column("shingles").to_pylist()]
        bounds = [0, *(np.flatnonzero(np.diff(searches)) + 1).tolist(), len(sets)]
        links = [(names[a + x], names[a + y]) for a, b in zip(bounds, bounds[1:]) if b - a > 1
                 for x, y in SignatureTree(sets[a:b]).links(percent, known[a:b])]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Equal rows share a key; one of them is enough.
    return (rows.select("doc", "text").join(members, "doc").select("same", "known", "searches", "text")
            .mapInArrow(cut, "same bigint, known bigint, searches array<bigint>, shingles binary")
            .select("same", "known", "shingles", F.explode("searches").alias("search"))
            .groupBy(F.pmod("search", F.lit(tasks)).alias("task")).applyInArrow(
                lambda table: search(table.select(["same", "known", "shingles", "search"])), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the least doc_id.

    Rows with one doc_id but different texts are judged apart, and of rows equal in both one
    stays. A NULL doc_id comes after all others. Rows without words all stay.
    """
    placed = _placed_in_components(docs, shingle_words, percent).where("component IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    first = placed.groupBy("component").agg(F.min(order)["doc"].alias("first"))
    texts = placed.groupBy("component", "doc").agg(F.count("*").alias("times"))
    changed = (texts.join(first, "component").select("doc", (F.col("doc") == F.col("first")).alias("stays"), "times")
               .where("NOT stays OR times > 1").checkpoint())
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("row"))
    kept = keyed.join(changed, "doc", "left_anti").select("row.*")
    repeated = changed.where("stays").select("doc")
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated, "doc").dropDuplicates(["doc"]).select("row.*"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder, linked where nine tenths of their 3-word sequences agree."""
    return link_similar(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)
