"""Document quality scores from histogram gradient-boosted trees over document statistics.

Spark ML's ``GBTClassifier`` grows the trees on binned statistics (`maxBins`
histogram bins for each).  For scoring, the trees are flattened into arrays, and
all documents of an Arrow batch walk down every tree together.

Defined results: a null text scores like an empty one.  Labels that are null,
and labels of documents that are missing, teach nothing.  If the labels that are
left hold fewer than two classes, every document gets their mean as its score
(0.5 without any label).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.corpus import documents, hash_share, held_out
from thermoflow.sources.tables import read_table

# Labelled documents that the trees are fitted on, about.
LEARN_FROM = 20_000
TREES = 20
DEPTH = 4
BINS = 64
KEEP_FROM = 0.3

STATISTICS = (
    "log_words",
    "mean_word_length",
    "distinct_word_share",
    "repeated_word_share",
    "words_per_line",
    "distinct_line_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "other_punctuation_share",
)

_UPPER, _LOWER, _DIGITS = (np.frombuffer(s, np.uint8) for s in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
_SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]\\^~=_@/", np.uint8)
_STOPS = np.frombuffer(b".,;:!?", np.uint8)
_OTHER = np.frombuffer(b"!\"'()+-", np.uint8)


def describe(text: str | None) -> list[float]:
    """The document's ``STATISTICS``, from its whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = len(words), max(1, int(seen[33:].sum()))
    letters = max(1, int(seen[_UPPER].sum() + seen[_LOWER].sum()))
    return [
        math.log1p(n),
        size / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        n / len(lines),
        len(set(lines)) / len(lines),
        float(seen[_UPPER].sum() / letters),
        *(float(seen[kind].sum() / size) for kind in (_DIGITS, _SYMBOLS, _STOPS, _OTHER)),
    ]


def _describe_all(texts: pa.Array) -> pa.Array:
    return pa.array([describe(t.as_py()) for t in texts], pa.list_(pa.float64()))


@dataclass(frozen=True)
class FlatTrees:
    """Boosted trees as arrays.  A node goes left if its feature is at most its threshold; leaves lead to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    offset: float = 0.0

    @classmethod
    def constant(cls, share: float) -> FlatTrees:
        share = min(max(share, 1e-6), 1 - 1e-6)
        none = np.zeros(0, np.int64)
        return cls(none, none.astype(float), none, none, none.astype(float), none, 0, math.log(share / (1 - share)) / 2)

    @classmethod
    def flatten(cls, model) -> FlatTrees:
        """From a fitted Spark ML model of boosted regression trees; leaf values carry their tree's weight."""
        nodes: list[list[float]] = []

        def add(node, weight: float) -> int:
            at = len(nodes)
            nodes.append([0, math.inf, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = [split.featureIndex(), split.threshold()]
                nodes[at][2:4] = [add(node.leftChild(), weight), add(node.rightChild(), weight)]
            return at

        roots = [add(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]
        feature, threshold, left, right, value = map(np.array, zip(*nodes))
        whole = [x.astype(np.int64) for x in (feature, left, right)]
        return cls(whole[0], threshold, whole[1], whole[2], value, np.array(roots), max(t.depth for t in model.trees))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        each = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[each, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.offset + self.value[at].sum(axis=1))))

    def score_column(self, text: Column) -> Column:
        """Scores of a text column, 0 to 1."""

        def score(texts: pa.Array) -> pa.Array:
            rows = np.array([describe(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
            return pa.array(self.score(rows), pa.float64())

        return F.arrow_udf(score, "double")(text)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM) -> FlatTrees:
    """Fit trees on ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, quality).

    About ``learn_from`` labels take part, chosen by a hash of their doc_id.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, learn_from / max(1, usable.count()))
    # About learn_from short rows, whatever the size of the corpus.
    chosen = F.broadcast(usable.where(hash_share(F.col("doc_id"), F.lit(share))))
    statistics = F.arrow_udf(_describe_all, "array<double>")
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", array_to_vector(statistics("text")).alias("features"))
    rows = rows.checkpoint()
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return FlatTrees.constant(next(iter(classes), 0.5))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, minInstancesPerNode=5, seed=7)
    return FlatTrees.flatten(trees.fit(rows))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; the trees learn from labels that aren't held out."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", learn_quality(docs, labels).score_column(F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
