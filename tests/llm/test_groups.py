"""Operators that compare rows with each other, against brute force over all pairs."""

import datetime as dt
import random

import numpy as np

from thermoflow.llm import embeddings, simhash, url_filters
from thermoflow.llm.components import connected_components


def smallest_reachable(ids, linked):
    found = np.array(ids)
    while True:
        new = np.array([min(found[i], found[row].min(initial=found[i])) for i, row in enumerate(linked)])
        if (new == found).all():
            return found.tolist()
        found = new


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 1), (3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for node, component in found.items():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(min, groups.values())) == [1, 7, 100] and len(found) == 61 + 61 + 2
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_golay_keys_meet_within_two_bits():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 23, 500)
    for bits in range(3):
        other = one.copy()
        for i in range(len(other)):
            for bit in random.sample(range(23), bits):
                other[i] ^= 1 << bit
        keys = [{(int(r), int(k)) for r, k in zip(*simhash.golay_keys(v))} for v in (one, other)]
        assert {r for r, _ in keys[0] & keys[1]} == set(range(500))


def test_fingerprints_within_two_bits_are_grouped(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints += prints[:5]
    unsigned = np.array(prints, np.uint64)
    rows = spark.createDataFrame([(i, int(p)) for i, p in enumerate(unsigned.view(np.int64))], "doc_id long, print long")
    component = {r["print"]: r.component_id for r in simhash.group_near_duplicates(rows).collect()}
    linked = [np.flatnonzero(np.bitwise_count(unsigned ^ p) <= 2) for p in unsigned]
    assert [component[int(p)] for p in unsigned.view(np.int64)] == smallest_reachable(range(len(prints)), linked)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    data = [(3, long), (1, long.upper()), (1, long.upper()), (None, long), (5, None), (4, " "), (None, "one other text"), (None, "one other text")]
    docs = spark.createDataFrame([(*r, "clash") for r in data], "doc_id long, text string, print string")
    kept = simhash.keep_representatives(docs)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "one other text"), (1, long.upper()), (4, " ")]
    assert kept.columns == docs.columns and simhash.keep_representatives(docs.limit(0)).count() == 0


def test_vectors_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # so that lists are cut into blocks
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = np.vstack([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 60, 0) + rng.normal(size=(60, 16)) * 0.02, base[:3]])
    labels = [i % 2 for i in range(60)] + [i % 2 for i in range(20)] + [0] * 60 + [0, 1, 0]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [None] * 16, 0), (905, [], 0)]
    data = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))] + odd
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(len(unit), dtype=bool)
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == smallest_reachable(range(len(unit)), [np.flatnonzero(r) for r in linked])
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_within_a_large_group_of_near_copies_are_found(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    vectors = np.vstack([rng.normal(size=(4000, 64)), centre + rng.normal(size=(2000, 64)) * 0.25])
    order = rng.permutation(len(vectors))
    df = spark.createDataFrame([(i, vectors[at].tolist(), 0) for i, at in enumerate(order)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(df).agg({"n_links": "sum"}).first()[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = int((unit @ unit.T >= 0.93).sum()) - len(unit)
    assert linked > 1_000_000 and 0.99 * linked <= found <= linked


def test_descriptions_widen_with_the_number_of_pivots():
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    pivots, one = unit(rng.normal(size=(6000, 64))), unit(rng.normal(size=(1000, 64)))
    across = rng.normal(size=one.shape)
    across = unit(across - (across * one).sum(axis=1, keepdims=True) * one)
    other = 0.93 * one + (1 - 0.93**2) ** 0.5 * across
    shared = [len(set(a) & set(b)) for a, b in zip(embeddings.describe(one, pivots), embeddings.describe(other, pivots))]
    assert np.mean(np.array(shared) >= embeddings.SHARED) >= 0.97


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    entries = [("bad.example", "block", day(10)), ("bad.example", "clear", day(80)), ("ok.bad.example", "allow", day(20)), (None, "block", day(1)), ("x.example", "block", None)]
    captures = [(url, n) for url in ("http://www.bad.example/a", "https://u@OK.bad.example:80/", "http://bad.example.org/", "nonsense", None) for n in (5, 10, 50, 80, 99)]
    judged = url_filters.judge_captures(
        spark.createDataFrame([(i, url, day(n)) for i, (url, n) in enumerate(captures)] + [(99, "http://bad.example", None)], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "host string, verdict string, dated timestamp"),
    )
    kept = {r.page_id: r.kept for r in judged.collect()}
    blocked = {i for i, (url, n) in enumerate(captures) if url and ("www.bad" in url and 10 <= n < 80 or "OK" in url and 10 <= n < 20)}
    assert {i for i, k in kept.items() if not k} == blocked and len(kept) == len(captures) + 1


def test_repeated_captures_all_stay(spark):
    at = dt.datetime(2026, 1, 5)
    captures = [(1, "http://bad.example/", at)] * 3 + [(None, None, None)] * 2 + [(2, "http://good.example/", None)] * 2
    judged = url_filters.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([("bad.example", "block", dt.datetime(2026, 1, 1))], "host string, verdict string, dated timestamp"),
    )
    assert sorted((r.page_id or 0, r.kept) for r in judged.collect()) == [(0, True)] * 2 + [(1, False)] * 3 + [(2, True)] * 2


def test_vectors_of_each_length_are_linked(spark):
    rng = np.random.default_rng(6)
    data, at = [], 0
    for length, count in ((16, 60), (8, 30), (3, 2)):
        for v in rng.normal(size=(count, length)):
            for copy in (v, v * 1.01 + 0.001):
                data.append((at, copy.tolist(), 0))
                at += 1
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(df).collect()}
    for i, (_, one, _) in enumerate(data):
        near = [j for j, (_, other, _) in enumerate(data) if i != j and len(other) == len(one) and np.dot(one, other) >= 0.93 * np.linalg.norm(one) * np.linalg.norm(other)]
        assert found[i].n_links == len(near) >= 1


def test_final_dots_and_very_long_hosts(spark):
    at = dt.datetime(2026, 1, 5)
    urls = ["http://bad.example./", "http://www.bad.example:80", "http://" + "a." * 100_000 + "bad.example/", "http://" + "a." * 100_000 + "good.example/", "http://../"]
    judged = url_filters.judge_captures(
        spark.createDataFrame([(i, url, at) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([("bad.example.", "block", dt.datetime(2026, 1, 1))], "host string, verdict string, dated timestamp"),
    )
    assert {r.page_id: r.kept for r in judged.collect()} == {0: False, 1: False, 2: False, 3: True, 4: True}
    none = judged.select("page_id", "url", "fetched_at").limit(0)
    assert url_filters.judge_captures(none, spark.createDataFrame([], "host string, verdict string, dated timestamp")).count() == 0
