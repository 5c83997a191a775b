"""Near-duplicate vectors by a pivot-permutation index.

Pivots are vectors sampled from the table, thinned so that no two of them are near
copies: the members of a large group would else each name other pivots of the many
in their midst.  Each vector is described by its closest pivots, ``NEAREST`` or a
few more where pivots are many, and every pivot keeps an inverted list of the
vectors that name it.  Two vectors are candidates if their
descriptions share at least ``SHARED`` pivots; candidates are verified by cosine
in double precision.

Two descriptions that share ``SHARED`` pivots also share one among the first
``n - SHARED + 1`` of each, of ``n`` pivots, when sorted by pivot number, so only that many
lists need to hold a vector.  A candidate pair is verified in the list of the
smallest pivot it shares, once.  Long lists are cut into blocks and each pair of
blocks is one task's work, which handles any length without a cap and without a
row for each pair: a block pair returns link counts and links that join its
groups.  The number of pivots grows with the square root of the table, so lists do
too.

Only vectors with the same label are compared.  Defined results: vectors that are
null, empty, zero or hold null or non-finite components, and those without a
label or of which no copy has an id, link with nothing.  Vectors of different lengths
are not compared; each length has pivots of its own.  Repeated vectors are compared
once and counted each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.components import connected_components
from thermoflow.llm.corpus import hash_share
from thermoflow.sources.tables import read_table

MIN_COSINE = 0.93
NEAREST = 8
SHARED = 3
BLOCK = 2048
# Pivots: this times the square root of the number of vectors, up to a table that is cheap to
# broadcast.  Beyond that lists get longer, which costs time but loses no link.
PIVOTS_PER_ROOT = 1.0
# Up to this many pivots NEAREST are enough; each doubling takes one more for the same recall.
PIVOTS_FOR_NEAREST = 256
MAX_PIVOTS = 1 << 15


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def thin_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """The unit vectors of the sample that are not close to an earlier one that stays.

    Close means up to twice as far (by 1 - cosine) as linked vectors can be, so that
    a group keeps few pivots even if only a part of its pairs is linked.
    """
    stays = np.ones(len(sample), bool)
    for i in range(len(sample)):
        if stays[i]:
            stays[i + 1 :] &= sample[i + 1 :] @ sample[i] < 2 * min_cosine - 1
    return sample[stays]


def describe(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the closest pivots of each unit vector, closest first."""
    closeness = vectors @ pivots.T
    more = max(0, round(math.log2(len(pivots) / PIVOTS_FOR_NEAREST)))
    nearest = min(NEAREST + more, len(pivots))
    some = np.argpartition(-closeness, nearest - 1, axis=1)[:, :nearest]
    order = np.argsort(-np.take_along_axis(closeness, some, axis=1), axis=1, kind="stable")
    return np.take_along_axis(some, order, axis=1)


def verify_block(ids: np.ndarray, copies: np.ndarray, pivots: np.ndarray, vectors: np.ndarray, side: np.ndarray, pivot: int, min_cosine: float):
    """Links between the rows of two blocks of a list (``side`` 0 and 1), or within one block (all 0).

    Gives the number of linked vectors for each row, and for each row a row of the
    same linked group.
    """
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    cosine = vectors[left] @ vectors[right].T
    linked = cosine >= min_cosine
    if left is right:
        np.fill_diagonal(linked, False)
    # Only rows with links go on; which pivots they share is counted for all pairs at once.
    in_left, in_right = linked.any(axis=1), linked.any(axis=0)
    left, right, linked = left[in_left], right[in_right], linked[np.ix_(in_left, in_right)]
    numbers, at = np.unique(pivots[np.concatenate([left, right])], return_inverse=True)
    names = np.zeros((len(left) + len(right), len(numbers)), np.float32)
    np.put_along_axis(names, at.reshape(-1, pivots.shape[1]), 1, axis=1)
    one, other = names[: len(left)], names[len(left) :]
    smaller = numbers < pivot
    linked &= one @ other.T >= min(SHARED, pivots.shape[1])
    linked &= one[:, smaller] @ other[:, smaller].T == 0
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    counts = np.bincount(a, weights=copies[b], minlength=len(ids))
    if side.any():
        counts += np.bincount(b, weights=copies[a], minlength=len(ids))
    group = np.arange(len(ids))
    while len(a):
        before = group.copy()
        np.minimum.at(group, a, group[b])
        np.minimum.at(group, b, group[a])
        group = group[group]
        if (group == before).all():
            break
    return counts.astype(np.int64), ids[group]


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id, links, other`` for distinct vectors: links found so far and one member of the same group; an id can come in several rows.

    ``vectors`` has ``id`` (long), ``label``, ``vector`` (array<double>, valid) and ``copies``.
    """
    wanted = F.least(F.lit(MAX_PIVOTS), F.greatest(F.lit(2 * NEAREST), F.ceil(PIVOTS_PER_ROOT * F.sqrt(F.count("*")))))
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg((wanted / F.count("*")).alias("share"), F.min("id").alias("least"))
    # A sample by hash for each length, of MAX_PIVOTS vectors at most in expectation, and one vector for certain.
    of_length = vectors.select("id", "vector", F.size("vector").alias("length")).join(lengths, "length")
    sample = of_length.where((F.col("id") == F.col("least")) | hash_share(F.col("id"), F.least(F.lit(1.0), "share")))
    samples: dict[int, list] = {}
    for row in sample.orderBy("length", "id").select("length", "vector").collect():
        samples.setdefault(row["length"], []).append(row["vector"])
    numbered, first = {}, 0
    for length, rows in samples.items():
        numbered[length] = (first, thin_pivots(_unit_vectors(pa.array(rows)), min_cosine))
        first += len(numbered[length][1])
    pivots = vectors.sparkSession.sparkContext.broadcast(numbered)

    def to_lists(batches):
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector"))
            for length in pa.compute.unique(sizes).to_pylist():
                yield lists_of(batch.filter(pa.compute.equal(sizes, length)), *pivots.value[length])

    def lists_of(own: pa.RecordBatch, first: int, of_length: np.ndarray) -> pa.RecordBatch:
        unit = _unit_vectors(own.column("vector"))
        named = np.sort(describe(unit, of_length), axis=1) + first
        lists = max(1, named.shape[1] - SHARED + 1)
        rows = np.repeat(np.arange(own.num_rows), lists)
        columns = [own.column(c).take(pa.array(rows)) for c in ("id", "label", "copies")]
        return pa.RecordBatch.from_arrays(
            [
                *columns,
                pa.array(named[:, :lists].ravel().astype(np.int32)),
                pa.array([r.tobytes() for r in named.astype(np.int32)], pa.binary()).take(pa.array(rows)),
                pa.array([r.tobytes() for r in unit], pa.binary()).take(pa.array(rows)),
            ],
            ["id", "label", "copies", "pivot", "pivots", "unit"],
        )

    lists = vectors.mapInArrow(to_lists, "id long, label long, copies long, pivot int, pivots binary, unit binary")
    lengths = lists.groupBy("label", "pivot").count().where("count > 1").checkpoint()
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own_block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = (
        lists.join(lengths, ["label", "pivot"])
        .withColumn("own", own_block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "with"))
        .withColumn("high", F.greatest("own", "with"))
        .withColumn("side", (F.col("own") > F.col("low")).cast("int"))
        .select("id", "label", "copies", "pivot", "pivots", "unit", "low", "high", "side")
    )

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        matrix = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(table.num_rows, -1)
        ids, sides = column("id"), column("side")
        if key[2].as_py() != key[3].as_py() and not 0 < sides.sum() < len(sides):
            counts, others = np.zeros(len(ids), np.int64), ids  # one of the two blocks is empty
        else:
            counts, others = verify_block(ids, column("copies"), matrix("pivots", np.int32), matrix("unit", np.float64), sides, key[1].as_py(), min_cosine)
        found = counts > 0
        return pa.table({"id": ids[found], "links": counts[found], "other": others[found]})

    # Dealt out by block pair; Spark would otherwise leave all blocks of a list in the task that joined it.
    dealt = placed.repartition("label", "pivot", "low", "high")
    return dealt.groupBy("label", "pivot", "low", "high").applyInArrow(verify, "id long, links long, other long")


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``rows`` (vec_id, embedding, label)."""
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    valid = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = rows.where(valid)
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = distinct.where("id is not null").checkpoint()
    links = link_vectors(distinct, min_cosine).checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(counts, "id", "left").join(groups, F.col("id") == groups["node"], "left")
    named = named.select("label", "vector", "id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("group")).checkpoint()
    least = named.groupBy("group").agg(F.min("id").alias("component_id")).checkpoint()
    named = named.join(least, "group").select("label", "vector", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    found = usable.join(named, ["label", "vector"], "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    others = rows.where(~F.coalesce(valid, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector of the table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
