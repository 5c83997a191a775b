"""Personal data in texts: fixed kinds by pattern, and further identifiers by bootstrapped contexts.

Only DataFrame functions are used.  E-mail addresses, IP addresses, card and phone
numbers are found by their form.  These, and long hexadecimal keys, are the seeds
of a bootstrap: the words before a seed are a lexical pattern, and whatever else
looks like an identifier after the same words is a candidate.  Patterns and
identifiers make a graph that is scored in turns: a pattern is as good as the
share of its identifiers that are trusted, and an identifier is trusted as far as
any of its patterns is.  Identifiers that a good pattern introduces are reported as
kind ``id``.

Offsets count code points, ends are exclusive.  Defined results: a null text is an
empty one and holds nothing.  Rows that agree in doc_id (null included) and text
have the same spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.bind import fence, let
from thermoflow.llm.corpus import documents

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "id"

# Matching starts only where an earlier start could not have matched, and never
# goes back over what it has read, so time is in proportion to the text.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the kind has, where that is rare in texts.
RARE = {"email": "@", "phone": "+"}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# What looks like an identifier: eight characters or more with a digit among them.
_TOKEN = "[A-Za-z0-9._%+@-]"
IDENTIFIER = rf"(?<!{_TOKEN})(?=[A-Za-z._%+@-]*+[0-9]){_TOKEN}{{7,}}[A-Za-z0-9]"
KEY = "[0-9a-fA-F]{32,}"
# The last words before it, with what stands between, as they read in the reversed text.
CONTEXT = r"^\S*+\s++\S++|^\S++"

TURNS = 3
MIN_CONFIDENCE = 0.5
# Distinct identifiers that a pattern without any merit is assumed to have beside its own.
DOUBT = 2.0
# Long arrays are worked on in blocks: an array that grows by one element at a time is copied each time.
BLOCK = 64


def _blocks(values: Column) -> Column:
    """The elements in arrays of at most ``BLOCK``."""
    last = F.ceil(F.size(values) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.slice(values, (i - 1) * BLOCK + 1, F.lit(BLOCK)))


def _occurrences(text: Column, pattern: str, rare: str | None = None) -> Column:
    """``array<struct<start, end, value, before>>`` of a pattern's matches; ``before`` is the text since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if rare:
        found = F.when(F.contains(text, F.lit(rare)), found)

    none = F.array().cast("array<struct<start: int, end: int, value: string, before: string>>")

    def add(done: Column, match: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + F.length(match["before"])
        end = start + F.length(match["value"])
        return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"), match["before"].alias("before"))))

    def join_blocks(blocks: Column) -> Column:
        """Places counted from each block's start, moved to count from the text's."""
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + F.element_at(b, -1)["end"])))
        moved = lambda m, by: m.withField("start", m["start"] + by).withField("end", m["end"] + by)
        return let(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.transform(b, lambda m: moved(m, F.get(at, i))))))

    def place(values: Column) -> Column:
        # The text between matches; what follows the last one is left out.
        between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        matches = F.zip_with(values, between, lambda value, before: F.struct(value.alias("value"), before.alias("before")))
        placed = let(matches, lambda found: F.transform(_blocks(found), lambda block: F.aggregate(block, none, add)))
        return F.when(F.size(values) > 0, let(placed, join_blocks))

    return F.coalesce(let(found, place), none)


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def _spans(text: Column, kind: str) -> Column:
    """``array<struct<start, rank, end, kind>>``: all data of one kind; the rank orders kinds that start together."""
    rank = F.lit(KINDS.index(kind))
    valid = F.filter(_occurrences(text, PATTERNS[kind], RARE.get(kind)), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_in_documents(docs: DataFrame) -> DataFrame:
    """Spans by form for each row of ``docs`` (doc_id, text), and the identifiers in it with their contexts.

    Returns ``doc_id, text_hash, spans, identifiers``.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_spans(text, kind) for kind in KINDS]
    identifiers = F.transform(
        _occurrences(text, IDENTIFIER),
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.xxhash64(m["value"]).alias("identifier"),
            m["value"].rlike(f"^{KEY}$").alias("key"),
            # Numbers count as the same word whatever their digits are.
            F.regexp_replace(F.lower(F.reverse(F.regexp_extract(F.reverse(m["before"]), CONTEXT, 0))), "[0-9]+", "0").alias("pattern"),
        ),
    )
    return fence(
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.array_sort(F.concat(*found)).alias("spans"), identifiers.alias("identifiers"))
    )


def score_patterns(graph: DataFrame, turns: int = TURNS) -> DataFrame:
    """``pattern, confidence`` from ``graph`` (pattern, identifier, seed), one row for each distinct pair."""
    scores = None
    for turn in range(turns):
        trust = F.col("seed").cast("double")
        scored = graph
        if turn:
            # Written tables on both sides let Spark split the join at very common patterns.
            trusted = graph.join(scores, "pattern").groupBy("identifier").agg(F.max("confidence").alias("trust")).checkpoint()
            scored = graph.join(trusted, "identifier")
            trust = F.greatest(trust, "trust")
        scores = scored.groupBy("pattern").agg((F.sum(trust) / (F.count("*") + DOUBT)).alias("confidence")).checkpoint()
    return scores


def discover(found: DataFrame) -> DataFrame:
    """``doc_id, text_hash, more``: spans of identifiers in good contexts that no span by form touches."""

    def touches(first: Column, last: Column):
        return lambda span: (span["start"] < last["end"]) & (span["end"] > first["start"])

    # Each identifier looks only at the spans near its block.
    block = F.col("block")
    near = F.filter("spans", touches(F.get(block, F.lit(0)), F.element_at(block, -1))).alias("near")
    blocks = found.where(F.size("identifiers") > 0).select("doc_id", "text_hash", "spans", F.explode(_blocks(F.col("identifiers"))).alias("block"))
    seen = blocks.select("doc_id", "text_hash", near, F.explode("block").alias("one"))
    known = F.exists("near", touches(F.col("one"), F.col("one"))).alias("known")
    seen = seen.select("doc_id", "text_hash", "one.*", known).where("pattern <> ''").checkpoint()
    graph = seen.groupBy("pattern", "identifier").agg(F.max(F.col("known") | F.col("key")).alias("seed")).checkpoint()
    good = score_patterns(graph).where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern").checkpoint()
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit(DISCOVERED).alias("kind"))
    fresh = seen.where("not known").join(good, "pattern", "left_semi")
    return fresh.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("more"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans, all_spans`` for each row of ``docs``: spans by form, and those with the discovered ones."""
    found = find_in_documents(docs).checkpoint()
    more = discover(found).withColumnsRenamed({"doc_id": "in_doc", "text_hash": "in_text"})
    joined = found.join(more, found["doc_id"].eqNullSafe(more["in_doc"]) & (found["text_hash"] == more["in_text"]), "left")
    everything = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))
    return joined.select("doc_id", "text_hash", "spans", everything.alias("all_spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced together."""
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")

    def join(done: Column, more: Column) -> Column:
        """Two lists of spans without overlaps as one; only the last of ``done`` can reach into ``more``."""
        last = F.element_at(done, -1)
        inside = F.filter(more, lambda span: span["start"] < last["end"])
        wider = last.withField("end", F.greatest(last["end"], F.element_at(inside, -1)["end"]))
        rest = F.slice(more, F.size(inside) + 1, F.size(more))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider), rest)
        return F.when(F.size(done) == 0, more).when(F.get(more, F.lit(0))["start"] < last["end"], joined).otherwise(F.concat(done, more))

    def add(done: Column, span: Column) -> Column:
        return join(done, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))

    def rebuild(piece: Column, spans: Column, origin: Column) -> Column:
        """``piece`` of the text, which begins at ``origin`` and ends with the last of ``spans``, masked."""
        before = lambda i: F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(origin)
        kept = lambda m, i: F.substring(piece, before(i) - origin + 1, m["start"] - before(i))
        return F.array_join(F.transform(spans, lambda m, i: F.concat(kept(m, i), F.lit("["), F.upper(m["kind"]), F.lit("]"))), "")

    def rebuild_blocks(blocks: Column) -> Column:
        # A substring is counted off from the start of its text, so each block of spans gets a short text of its own.
        end = lambda block: F.element_at(block, -1)["end"]
        origin = lambda i: F.when(i > 0, end(F.get(blocks, i - 1))).otherwise(0)
        piece = lambda block, i: F.substring(text, origin(i) + 1, end(block) - origin(i))
        masked = F.transform(blocks, lambda block, i: let(piece(block, i), lambda own: rebuild(own, block, origin(i))))
        return F.concat(F.array_join(masked, ""), F.substring(text, end(F.element_at(blocks, -1)) + 1, F.length(text)))

    merged = F.aggregate(F.transform(_blocks(spans), lambda block: F.aggregate(block, none, add)), none, join)
    return F.when(F.size(spans) > 0, let(merged, lambda found: let(_blocks(found), rebuild_blocks))).otherwise(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; all other columns and rows as they are."""
    spans = find_personal_data(docs).where(F.size("all_spans") > 0)
    spans = spans.groupBy("doc_id", "text_hash").agg(F.first("all_spans").alias("spans")).checkpoint()
    docs, found = docs.alias("docs"), spans.alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(F.col("docs.text")) == F.col("found.text_hash"))
    masked = F.when(F.col("found.spans").isNull(), F.col("docs.text")).otherwise(mask(F.col("docs.text"), F.col("found.spans")))
    columns = [masked.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]
    return docs.join(found, same, "left").select(*columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind and all spans, for every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents(spark, folder)).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.col("all_spans")).alias("spans"),
    )
