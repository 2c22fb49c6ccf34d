"""Approximate nearest neighbours by inner product, with a hash-prefix forest.

Each tree turns a vector into a string of bits: at every step, on which side of a plane
between two groups of sampled vectors it lies. Sorted by these strings, the vectors that
share a prefix stand together. A query goes down every tree to its longest match, then
up all trees in step, shortening the prefixes until they hold enough candidates, and is
compared with all of those. Equal vectors are searched once, whoever holds them.

How many candidates are enough depends on the table: the less its vectors cluster, the
larger the share of them. So a few queries are first compared with every vector, and their
true neighbours tell how many candidates the others need. Where that many comparisons
would exceed the number of vectors, each query is compared with all vectors once instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

NEIGHBOURS = 20
TREES = 4
DEPTH = 10
SAMPLE_ROWS = 16_000
CANDIDATES = 48_000
TRIAL_QUERIES = 128
RECALL = 0.95
# Blocks hold at least so many rows, and more where queries meet so many that they would
# be copied to more than BLOCKS of them.
BLOCK_ROWS = 1024
BLOCKS = 16
# However large the table, a task holds no more than this many vectors to compare with.
MOST_ROWS = 65_536
SCORES_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class _Tree:
    """Planes of a binary tree in heap order; node 1 is the root."""

    normals: np.ndarray
    shifts: np.ndarray

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector reaches: its bits as a number, first bit highest."""
        node = np.ones(len(vectors), np.int64)
        for _ in range(DEPTH):
            right = np.einsum("ij,ij->i", vectors, self.normals[node]) > self.shifts[node]
            node = 2 * node + right
        return node - (1 << DEPTH)


def _grow(sample: np.ndarray, random: np.random.Generator) -> _Tree:
    """Split the sample in two around a pair of centres, then each part in the same way."""
    normals, shifts = random.standard_normal((1 << DEPTH, sample.shape[1])), np.zeros(1 << DEPTH)
    members = {1: sample}
    for node in range(1, 1 << DEPTH):
        own = members.pop(node)
        if len(own) > 1:
            centres = own[random.choice(len(own), 2, replace=False)]
            for _ in range(6):
                normals[node] = centres[1] - centres[0]
                shifts[node] = normals[node] @ centres.mean(axis=0)
                right = own @ normals[node] > shifts[node]
                if right.all() or not right.any():
                    break
                centres = np.stack([own[~right].mean(axis=0), own[right].mean(axis=0)])
        right = own @ normals[node] > shifts[node]
        members[2 * node], members[2 * node + 1] = own[~right], own[right]
    return _Tree(normals, shifts)


@dataclass(frozen=True)
class _Forest:
    """Trees, and where each leaf starts in each tree's sorted array of strings."""

    trees: list[_Tree]
    starts: list[np.ndarray]
    block_rows: int = BLOCK_ROWS

    def blocks(self, tree: int, strings: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The block of the sorted array each vector lies in; equal strings go in any order."""
        starts = self.starts[tree]
        size = np.maximum(1, starts[strings + 1] - starts[strings])
        return (starts[strings] + (keys * 2654435761 & 0x7FFFFFFF) % size) // self.block_rows

    def levels(self, strings: list[np.ndarray], candidates: int) -> tuple[np.ndarray, np.ndarray]:
        """How far up the trees each query goes to meet enough candidates, and how many it meets."""
        level, found = np.zeros(len(strings[0]), np.int64), np.zeros(len(strings[0]), np.int64)
        for up in range(DEPTH + 1):
            held = sum(starts[((own >> up) + 1) << up] - starts[(own >> up) << up] for own, starts in zip(strings, self.starts))
            level = np.where(found < candidates, up, level)
            found = np.where(found < candidates, held, found)
        return level, found

    def enough(self, queries: np.ndarray, query: np.ndarray, near: np.ndarray, least: int) -> int | None:
        """How many candidates, from ``least`` on, lead ``queries`` to a share RECALL of their true
        neighbours ``near`` (``query`` tells whose); None if comparing with all vectors is cheaper."""
        strings = [tree.strings(queries) for tree in self.trees]
        apart = [own[query] ^ tree.strings(near) for own, tree in zip(strings, self.trees)]
        meet = np.min([sum((bits >> up) > 0 for up in range(DEPTH)) for bits in apart], axis=0)
        total = self.starts[0][-1]
        while least < total:
            level, found = self.levels(strings, least)
            if found.mean() >= total:
                break
            if (meet <= level[query]).mean() >= RECALL:
                return least
            least = least * 5 // 4 + 1
        return None

    def visits(self, vectors: np.ndarray, candidates: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, tree, block) of everything each query is compared with."""
        strings = [tree.strings(vectors) for tree in self.trees]
        level, _ = self.levels(strings, candidates)
        visits = []
        for number, (own, starts) in enumerate(zip(strings, self.starts)):
            low, high = starts[(own >> level) << level], starts[((own >> level) + 1) << level]
            # At the root every tree holds the same vectors.
            count = np.where((high > low) & ((level < DEPTH) | (number == 0)), (high - 1) // self.block_rows - low // self.block_rows + 1, 0)
            query = np.repeat(np.arange(len(vectors)), count)
            block = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + (low // self.block_rows)[query]
            visits.append((query, np.full(len(query), number), block))
        return tuple(np.concatenate(parts) for parts in zip(*visits))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all stored vectors equally long, so that the largest inner
    product is also the smallest angle."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors ** 2).sum(axis=1)))])


def nearest(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS, candidates: int = CANDIDATES) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) that
    satisfies the condition ``is_query``, its nearest other rows by inner product.

    Nearest first, ties to the smaller vec_id; fewer rows than ``neighbours`` if there are
    no more. Every row is indexed; only the planes are fitted to a sample of at most
    SAMPLE_ROWS vectors. ``candidates`` is how many vectors a query meets at least, over all
    trees; up to that many rows the search is exact. On larger tables a query meets as many as
    it takes to find a share RECALL of the true neighbours, measured on TRIAL_QUERIES queries.
    Vectors that are NULL, zero, of another length than most, or hold NULL or
    non-finite components take no part.
    """
    usable = vectors.select("vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    # Rows with equal vectors tie, so only the first few of them can be in any result.
    by_vector = Window.partitionBy("embedding")
    held = (usable.withColumn("copy", F.row_number().over(by_vector.orderBy("vec_id"))).where(F.col("copy") <= neighbours + 1)
            .withColumn("same", F.min("vec_id").over(by_vector)).checkpoint())
    distinct = held.where("copy = 1").select("same", "embedding")
    asked = usable.where(is_query).join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), F.col("same").alias("query"))
    usual = distinct.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    distinct = distinct.where(F.size("embedding") == usual["width"])
    sample = distinct.orderBy(F.xxhash64("same"), "same").limit(SAMPLE_ROWS).collect()
    squared = F.aggregate("embedding", F.lit(0.0), lambda sum_so_far, x: sum_so_far + x.cast("double") * x)
    longest, total = distinct.agg(F.max(squared), F.count("*")).first()
    fitted = _lifted(np.array([row["embedding"] for row in sample], np.float64), longest)
    random = np.random.default_rng(7)
    trees = [_grow(fitted, random) for _ in range(TREES if total > candidates else 1)]

    def leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted = _lifted(_matrix(batch.column("embedding")), longest)
            for number, tree in enumerate(trees):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lifted), number)), pa.array(tree.strings(lifted))], names=["tree", "leaf"])

    # One count per leaf: TREES * 2 ** DEPTH rows at most.
    counts = np.zeros((len(trees), 1 << DEPTH), np.int64)
    for row in distinct.select("embedding").mapInArrow(leaves, "tree bigint, leaf bigint").groupBy("tree", "leaf").count().collect():
        counts[row["tree"], row["leaf"]] = row["count"]
    forest = _Forest(trees, [np.concatenate([[0], np.cumsum(own), [own.sum()]]) for own in counts])

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names, ids = queries.column("same").to_numpy(), rows.column("same").to_numpy()
        found = []
        if len(ids):
            against = _matrix(rows.column("embedding").combine_chunks())
            step = max(1, SCORES_AT_ONCE // len(ids))
            for part in range(0, len(names), step):
                scores = _matrix(queries.slice(part, step).column("embedding").combine_chunks()) @ against.T
                # One more than asked for, as the query meets itself; ties at the end all stay.
                last = np.partition(scores, -min(len(ids), neighbours + 1), axis=1)[:, -min(len(ids), neighbours + 1)]
                query, row = np.nonzero(scores >= last[:, None])
                found.append((names[part + query], ids[row], scores[query, row]))
        columns = [np.concatenate(own) for own in zip(*found)] if found else [names[:0], names[:0], np.zeros(0)]
        return pa.table(dict(zip(("query", "same", "score"), columns)))

    queries = distinct.join(asked.select(F.col("query").alias("same")).distinct(), "same").select("same", "embedding")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "same")
    wanted = None
    if total > candidates:
        tried = queries.orderBy(F.xxhash64("same"), "same").limit(TRIAL_QUERIES).toArrow()

        def compare_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from compare(tried, pa.Table.from_batches([batch])).to_batches()

        true = (distinct.mapInArrow(compare_all, "query bigint, same bigint, score double").where("query != same")
                .withColumn("place", F.row_number().over(first)).where(F.col("place") <= neighbours)
                .join(distinct, "same").select("query", "embedding").toArrow())
        if len(true):
            number = {name: k for k, name in enumerate(tried.column("same").to_pylist())}
            vectors_tried = _matrix(tried.column("embedding").combine_chunks())
            wanted = forest.enough(np.column_stack([vectors_tried, np.zeros(len(vectors_tried))]),
                                   np.array([number[name] for name in true.column("query").to_pylist()]),
                                   _lifted(_matrix(true.column("embedding").combine_chunks()), longest), candidates)
    if wanted is None:
        # The root of one tree holds all vectors.
        trees, wanted = trees[:1], total
    forest = _Forest(trees, forest.starts[:len(trees)], min(max(BLOCK_ROWS, wanted // BLOCKS), MOST_ROWS))

    def stored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lifted, keys = _lifted(_matrix(batch.column("embedding")), longest), batch.column("same").to_numpy()
            for number, tree in enumerate(trees):
                blocks = forest.blocks(number, tree.strings(lifted), keys)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(blocks), *batch.columns],
                                                 names=["tree", "block", "same", "embedding"])

    def visiting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("embedding"))
            query, tree, block = forest.visits(np.column_stack([vectors, np.zeros(len(vectors))]), wanted)
            yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(block), *(own.take(pa.array(query)) for own in batch.columns)],
                                             names=["tree", "block", "same", "embedding"])

    layout = "tree bigint, block bigint, same bigint, embedding " + distinct.schema["embedding"].dataType.simpleString()
    met = (queries.mapInArrow(visiting, layout).groupBy("tree", "block")
           .cogroup(distinct.mapInArrow(stored, layout).groupBy("tree", "block"))
           .applyInArrow(compare, "query bigint, same bigint, score double"))
    near = (met.groupBy("query", "same").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= neighbours + 1))
    # Back from distinct vectors to the rows that hold them, then to the queries that do.
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    rows = (near.join(held.select("same", "vec_id"), "same").withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= neighbours + 1).select("query", "vec_id", "score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(rows, "query").where("query_id != vec_id").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding of a data folder, among all its rows."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
