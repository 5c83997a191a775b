"""Hard negatives for contrastive training: rows of another label that score close to a positive, but not too close.

Each anchor has its best-scoring rows of the same label as positives.  A positive's
negatives are the best-scoring rows of other labels within a window of shares of its
score.

Rows are dealt out in blocks by id, and every block of anchors meets every block of
rows in a task of its own.  The task builds an inverted multi-index of its rows: the
vectors are halved, each half has a codebook of its own, and a pair of codewords is
a cell.  A row's score is at most the sum of two bounds, each the product of half
the anchor with a codeword plus half the anchor's length times the codeword's
radius.  A heap visits the cells by that sum, highest first, and stops once the next
bound can't change a result, so the results are those of comparing all pairs.
Positives are merged over the blocks before the windows are searched.

Defined results: rows with a null id, label or vector, or with a null or non-finite
component, take no part; nor do rows with a component beyond ``MAX_COMPONENT`` steps,
whose sums would no longer be exact.  Vectors of different lengths are not compared.
Of rows that share an id one counts, the smallest by label and vector.  An anchor
without positives, or a positive without negatives, gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 256
MAX_COMPONENT = 1 << 20
POSITIVES, NEGATIVES = 5, 3
# Negatives score from 50 to 95 hundredths of the positive.
WINDOW = (50, 95)
BLOCK_ROWS = 1 << 16
LEAST_BLOCKS = 32
KMEANS_ROUNDS = 5

ROW = "vec_id long, label long, vector array<int>"


class Codebook:
    """Codewords for one half of the vectors, with the radius that holds every member."""

    def __init__(self, halves: np.ndarray, size: int):
        # Start from rows spread over the order of ids; a few rounds are enough for bounds that prune.
        words = np.unique(halves[np.linspace(0, len(halves) - 1, size).astype(int)], axis=0)
        for _ in range(KMEANS_ROUNDS):
            member = self._closest(halves, words)
            counts = np.bincount(member, minlength=len(words))
            sums = np.zeros_like(words)
            np.add.at(sums, member, halves)
            words = sums[counts > 0] / counts[counts > 0, None]
        self.words, self.member = words, self._closest(halves, words)
        self.radius = np.zeros(len(words))
        np.maximum.at(self.radius, self.member, np.linalg.norm(halves - words[self.member], axis=1))

    @staticmethod
    def _closest(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.argmax(halves @ words.T - (words**2).sum(axis=1) / 2, axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any member of each codeword can score with each query."""
        return queries @ self.words.T + np.linalg.norm(queries, axis=1, keepdims=True) * self.radius


class MultiIndex:
    """An inverted multi-index over rows sorted by id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.half = vectors.shape[1] // 2
        size = math.ceil(len(ids) ** 0.25)
        self.books = [Codebook(part, size) for part in (vectors[:, : self.half], vectors[:, self.half :])]
        first, second = (book.member for book in self.books)
        cell = first * len(self.books[1].words) + second
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0].words) * len(self.books[1].words) + 1)).tolist()

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(self.books[0].bounds(queries[:, : self.half]), self.books[1].bounds(queries[:, self.half :]))

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells as (bound, start, end), by falling bound."""
        a, b = np.argsort(-first).tolist(), np.argsort(-second).tolist()
        first, second = first.tolist(), second.tolist()
        width = len(b)
        heap = [(-first[a[0]] - second[b[0]], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # Each pair is reached once: down the first column, then along its row.
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))
            if j + 1 < width:
                heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
            cell = a[i] * width + b[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` by falling score, then by id."""
    if len(scores) > count:
        enough = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def search(index: MultiIndex, bounds, anchor: np.ndarray, wanted: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (low, high) the first ``count`` wanted rows whose score lies in it, as scores and ids.

    A window is certified once it is full and the next cell can't reach its last
    score, or once the next cell can't reach the window at all.
    """
    found = [(np.empty(0), np.empty(0, np.int64))] * len(windows)
    needed = windows[:, 0].copy()
    # Bounds are sums of rounded products; scores are whole numbers, so half a step covers that.
    for bound, start, end in index.cells(*bounds):
        if bound + 0.5 < needed.min():
            break
        scores = index.vectors[start:end] @ anchor
        use = wanted[start:end] & (scores >= needed.min())
        if not use.any():
            continue
        scores, ids = scores[use], index.ids[start:end][use]
        for w, (_, high) in enumerate(windows):
            inside = (scores >= needed[w]) & (scores <= high)
            if inside.any():
                found[w] = best(np.concatenate([found[w][0], scores[inside]]), np.concatenate([found[w][1], ids[inside]]), count)
                if len(found[w][0]) == count:
                    needed[w] = found[w][0][-1]
    return found


def _matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _search_block(key, anchors: pa.Table, rows: pa.Table, positives: int, negatives: int) -> pa.Table:
    """Positives of each anchor within one block of rows, or, where anchors come with windows, the negatives in them."""
    mining = "windows" in anchors.column_names
    out = []
    if anchors.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        index = MultiIndex(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows))
        vectors = _matrix(anchors)
        own = zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), vectors, index.bounds(vectors))
        for i, (anchor_id, label, anchor, bounds) in enumerate(own):
            if mining:
                given = anchors.column("windows")[i].as_py()
                windows = np.array([(w["low"], w["high"]) for w in given], np.float64)
                found = search(index, bounds, anchor, index.labels != label, windows, negatives)
                out += [(anchor_id, w["positive_id"], w["score"], int(s), int(r)) for w, f in zip(given, found) for s, r in zip(*f)]
            else:
                wanted = (index.labels == label) & (index.ids != anchor_id)
                (found,) = search(index, bounds, anchor, wanted, np.array([[-np.inf, np.inf]]), positives)
                out += [(anchor_id, int(r), int(s), None, None) for s, r in zip(*found)]
    names = ["anchor_id", "positive_id", "positive_score", "negative_score", "negative_id"]
    return pa.table([pa.array([row[i] for row in out], pa.int64()) for i in range(5)], names)


FOUND = "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long"


def quantize(vector: Column, steps: int = STEPS) -> Column:
    """Components as whole numbers of ``1 / steps``, rounded down, so that scores are exact; null if one can't be."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * steps) < MAX_COMPONENT))
    return F.when(usable, whole.cast("array<int>"))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``rows`` (vec_id, label, embedding).

    ``is_anchor`` is a condition on ``vec_id``.  Equal scores come by id.
    """
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), quantize(F.col("embedding")).alias("vector"))
    usable = usable.where("vec_id is not null and label is not null and size(vector) > 0")
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    total, n_anchors = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = LEAST_BLOCKS + total // block_rows, 1 + n_anchors // block_rows

    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    key = ["length", "row_block", "anchor_block"]
    length = F.size("vector").alias("length")
    of_rows = usable.select("*", length, dealt(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    task = partial(_search_block, positives=positives, negatives=negatives)

    def over_all_blocks(anchors: DataFrame) -> DataFrame:
        # Under names of their own, since both sides come from one table.
        own = [F.col(c).alias(c) for c in anchors.columns]
        of_anchors = anchors.select(*own, length.alias("length"), dealt(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
        return of_anchors.groupBy(*key).cogroup(of_rows.groupBy(*key)).applyInArrow(lambda k, a, r: task(k, a, r), FOUND)

    def first(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = usable.where(is_anchor)
    chosen = first(over_all_blocks(anchors), ["anchor_id"], "positive_score", "positive_id", positives)
    low, high = (F.lit(share) * F.col("positive_score") for share in window)
    searched = F.struct("positive_id", F.col("positive_score").alias("score"), F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    windows = chosen.where(low <= high).groupBy("anchor_id").agg(F.collect_list(searched).alias("windows"))
    windowed = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).drop("anchor_id").checkpoint()
    mined = first(over_all_blocks(windowed), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
