"""The columns of each document job over stored tables, restated in plain Python."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from test_groups import smallest_reachable
from test_texts import ODD_TEXTS, plain_measures, plain_spans
from thermoflow.llm import byte_bpe, hosts, language, licenses, packing, personal_data, quality, simhash

WORD = r"[^\x20\x09-\x0D]+"
LICENSE_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The smallest tables with odd documents added."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    named = "Under the MIT License, CC-BY 4.0 or the gnu general\npublic LICENSE; mit license."
    odd = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate([*ODD_TEXTS, named])], "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(frame, texts):
    found = {r.doc_id: r for r in frame.collect()}
    assert found.keys() == texts.keys() and frame.count() == len(texts)
    return found


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, folder, texts):
    for doc_id, r in by_id(personal_data.document_personal_data(spark, folder), texts).items():
        spans = [(start, end, kind) for start, _, end, kind in plain_spans(texts[doc_id])]
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert r.base_sha256 == sha256(",".join(listed)) and set(listed) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]


def test_quality_and_language(spark, folder, texts):
    for doc_id, r in by_id(quality.document_quality(spark, folder), texts).items():
        assert r.held_out == held_out(doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").collect()}
    found = by_id(language.document_languages(spark, folder), texts)
    for doc_id, r in found.items():
        assert r.held_out == held_out(doc_id) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[doc_id] or "")))
    unseen = [found[d].lang_pred == lang for d, lang in langs.items() if found[d].held_out and found[d].lang_pred != "und"]
    assert len(unseen) > 10 and np.mean(unseen) > 0.9


def test_flattened_trees_score_as_the_fitted_model(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(600, 4))
    labels = (values[:, 0] * values[:, 1] + 0.3 * rng.normal(size=600) > 0).astype(float)
    rows = spark.createDataFrame([(v.tolist(), float(y)) for v, y in zip(values, labels)], "v array<double>, label double")
    rows = rows.withColumn("features", array_to_vector("v"))
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=1).fit(rows)
    fitted = model.transform(rows).select("v", vector_to_array("probability")[1].alias("p")).collect()
    flat = quality.FlatTrees.flatten(model).score(np.array([r.v for r in fitted]))
    assert np.allclose(flat, [r.p for r in fitted], rtol=1e-12) and flat.std() > 0.1


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    documents, sequences = {}, {}
    for r in packing.packed_documents(spark, folder).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        documents.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ends = lambda pieces: [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
    for pieces in [*documents.values(), *sequences.values()]:
        assert [start for start, _ in sorted(pieces)] == ends(pieces)[:-1]
    assert {d: ends(pieces)[-1] for d, pieces in documents.items()} == {d: len(i) for d, i in ids.items()}
    assert max(ends(pieces)[-1] for pieces in sequences.values()) <= 2048


def test_byte_tokens(spark, folder, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc_id, r in by_id(byte_bpe.document_tokens(spark, folder), texts).items():
        ids = plain.encode_ordinary(texts[doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id] or ""))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = re.findall(WORD, ascii_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    ids = sorted(texts)
    prints = np.array([plain_fingerprint(texts[d]) for d in ids], np.uint64)
    groups = smallest_reachable(ids, [np.flatnonzero(np.bitwise_count(prints ^ p) <= 2) for p in prints])
    found = by_id(simhash.near_duplicate_documents(spark, folder), texts)
    assert [(found[d].fingerprint, found[d].component_id) for d in ids] == [(f"{p:016x}", g) for p, g in zip(prints.tolist(), groups)]


def test_host_rules(spark, folder, texts):
    for doc_id, r in by_id(hosts.document_rules(spark, folder), texts).items():
        measures = plain_measures(texts[doc_id])
        failed = measures[0] < 50 or 100 * measures[4] > 50 * measures[0]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (*measures, failed)
        assert not (failed and r.kept)


def test_licenses(spark, folder, texts):
    seen = set()
    for doc_id, r in by_id(licenses.document_licenses(spark, folder), texts).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[doc_id]))
        places = [
            (i, label)
            for phrase, label in LICENSE_NAMES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
        seen |= labels
    assert {"gpl", "mit", "cc-by"} <= seen
