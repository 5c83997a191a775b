"""Quality rules with host-level verdicts, in DataFrame functions alone.

Every document is measured against a set of rules.  Failures are summed up by
host (``source``), and each host's failure rate is shrunk towards that of all
hosts with a beta prior whose two parameters are estimated from the hosts'
own rates (method of moments).  A host with few documents thus needs stronger
evidence than one with many.  The verdict on a host goes back to its documents.

Defined results: a null text has no words and fails the length rule.  A document
without a host has no host verdict and is judged alone.  Rows are judged one by
one, so repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.bind import fence, let
from thermoflow.llm.corpus import documents

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_MEAN_WORD_LENGTH = 20
# Hosts whose shrunk failure rate is higher are rejected as a whole.
MAX_HOST_FAILURE_RATE = 0.5

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"


def words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds at least twice.

    Windows are sorted by hash and place, so equal ones are neighbours.  Every
    repeated window then adds the words that the one before it (by place) did not
    cover.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("at")),
    )
    counted = let(F.array_sort(windows), lambda ordered: _words_covered(_places_of_repeats(ordered)))
    return F.when(F.size(words) > 3, counted).otherwise(0).cast("long")


def _places_of_repeats(ordered: Column) -> Column:
    def repeated(window: Column, i: Column) -> Column:
        same_as_last = (i > 0) & (F.get(ordered, i - 1)["hash"] == window["hash"])
        same_as_next = (i < F.size(ordered) - 1) & (F.get(ordered, i + 1)["hash"] == window["hash"])
        return same_as_last | same_as_next

    return F.array_sort(F.transform(F.filter(ordered, repeated), lambda window: window["at"]))


def _words_covered(places: Column) -> Column:
    start = F.struct(F.lit(0).alias("count"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda so_far, at: F.struct((so_far["count"] + F.least(at - so_far["last"], F.lit(3))).alias("count"), at.alias("last")),
        lambda so_far: so_far["count"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the counts the rules need, for each row of ``docs`` (doc_id, source, text)."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        "doc_id",
        "source",
        F.filter(F.split(text, WHITE_SPACE, -1), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    words, lines = F.col("words"), F.col("lines")
    return fence(parts).select(
        "doc_id",
        "source",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words_in_repeated_windows(words).alias("n_repeat_words"),
    )


def host_rates(failures: DataFrame) -> DataFrame:
    """``source, n_docs, failure_rate`` with rates shrunk by an empirical beta prior.

    ``failures`` has ``source`` and a boolean ``failed`` for each document.
    """
    hosts = failures.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("n")).alias("noise"))
    # What the rates' spread exceeds sampling noise by is the hosts' own spread; the
    # prior weighs as many documents as would explain it.
    room = F.col("mean") * (1 - F.col("mean"))
    own = F.greatest(F.col("spread") - room * F.col("noise"), room / 1000, F.lit(1e-9))
    prior = prior.select("mean", F.greatest(room / own - 1, F.lit(1.0)).alias("weight"))
    # One row, so the join only adds two constants to each host.
    shrunk = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select("source", F.col("n").alias("n_docs"), shrunk.alias("failure_rate"))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, rule failures and the verdict for each row of ``docs`` (doc_id, source, text)."""
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)
    other = (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * words)
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
        | (F.col("word_chars") > MAX_MEAN_WORD_LENGTH * words)
    )
    measured = measure(docs).withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | other).checkpoint()
    rejected = host_rates(measured).where(F.col("failure_rate") > MAX_HOST_FAILURE_RATE).select("source", F.lit(True).alias("host_rejected")).checkpoint()
    return measured.join(rejected, "source", "left").withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull())


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule measures of every document and whether it is kept."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
