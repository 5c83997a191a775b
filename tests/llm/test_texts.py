"""Operators that read one text at a time, against plain restatements of their rules."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermoflow.llm import byte_bpe, hosts, language, licenses, packing, personal_data, quality, token_counts

ODD_TEXTS = [None, "", " \n\t", "...", "a", "a b c", "a b c a b c", "日本 é́ 😀", "x" * 70_000, "y 1 " * 20_000]


def rows(spark, texts, **more):
    extra = "".join(f", {name} string" for name in more)
    data = [(i, t, *more.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, f"doc_id long, text string{extra}")


def random_texts(parts, count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_languages_are_told_apart_and_odd_texts_have_a_result(spark):
    # Made-up sentences in two languages.
    english, german = "the cat sat on the mat and the dog ran off ", "der hund und die katze sitzen auf der matte "
    docs = rows(spark, [english * n for n in range(1, 9)]).selectExpr("doc_id", "text", "'en' lang")
    docs = docs.union(rows(spark, [german * n for n in range(1, 9)]).selectExpr("doc_id + 100", "text", "'de'"))
    profiles = language.learn_profiles(docs.union(docs.selectExpr("doc_id", "text", "null")))
    assert profiles.identify("the dog sat on the cat")[0] == "en" and profiles.identify("die katze und der hund")[0] == "de"
    assert [profiles.identify(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3
    found = rows(spark, ODD_TEXTS).select(profiles.identify_column(F.col("text")))
    assert found.count() == len(ODD_TEXTS)
    assert language.learn_profiles(docs.limit(0)).identify("text") == ("und", 0.0)


def test_documents_with_letters_stay_when_no_language_is_known(spark):
    docs = rows(spark, ODD_TEXTS).selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {i for i, t in enumerate(ODD_TEXTS) if any(map(str.isalpha, t or ""))}


def test_ngram_counts_do_not_depend_on_blocks(monkeypatch):
    text = "an example text with some words " * 30
    whole = language.count_ngrams(text)
    monkeypatch.setattr(language, "_BLOCK", 17)
    blocks = language.count_ngrams(text)
    assert np.array_equal(whole[0], blocks[0]) and np.array_equal(whole[1], blocks[1])


def test_quality_trees_learn_and_match_the_fitted_model(spark):
    good = [f"Some plain words make sentence number {i}. It ends well." for i in range(60)]
    bad = [f"spam### spam### spam### {i} $$$ %%%" for i in range(60)]
    docs = rows(spark, good + bad)
    labels = docs.selectExpr("doc_id", "int(doc_id < 60) quality")
    trees = quality.learn_quality(docs, labels)
    scores = [r.s for r in docs.select(trees.score_column(docs["text"]).alias("s"), "doc_id").orderBy("doc_id").collect()]
    assert min(scores[:60]) > 0.5 > max(scores[60:])
    odd = rows(spark, ODD_TEXTS)
    assert all(0 <= r.s <= 1 for r in odd.select(trees.score_column(odd["text"]).alias("s")).collect())
    assert quality.learn_quality(docs, labels.limit(0)).score(np.zeros((1, 11)))[0] == pytest.approx(0.5)
    assert quality.learn_quality(docs, labels.where("quality = 1")).score(np.zeros((2, 11))).min() > 0.99


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


def test_tree_reduction_gives_the_ids_of_the_whole_text(ranks_path):
    parts = ["a", "b", " ", "  ", "\n", "'", "'s", "1", "22", ".", ",", "é", "日本", "\t", "ll", "!", "\x1c", "\x85", "　", "😀"]
    for leaf, window in ((7, 2), (20, 4)):
        bpe = byte_bpe.ByteBpe(ranks_path, leaf, window)
        for text in random_texts(parts, 3000, leaf):
            ids = bpe.encode(text)
            assert ids == bpe.vocabulary.encode_ordinary(text), repr(text)
            assert bpe.decode(ids).decode() == text


def test_very_long_runs_of_white_space_can_be_encoded(ranks_path):
    bpe = byte_bpe.load(ranks_path)
    short = "x" + " " * 9000 + "y" + "\n" * 5000
    assert bpe.encode(short) == bpe.vocabulary.encode_ordinary(short)
    long = "a" + "\n" * 1_000_000 + "b"
    assert bpe.decode(bpe.encode(long)).decode() == long


def test_kept_runs_give_the_tokenizers_ids():
    tokenizer = packing.load(packing.vocabulary_path())
    parts = ["a", "B", " ", "\n", "'", "'s", "1", ".", "É", "日本", "\t", "́", "\x1c", "Σ", "İ", "<|endoftext|>", "ß", "ﬁ", "\r", "\0"]
    texts = random_texts(parts, 3000, 1) + ["The quick brown foxes' tails, 1984!"]
    for text, ids in zip(texts, tokenizer.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_merges_build_every_token_from_its_bytes():
    tokenizer = packing.load(packing.vocabulary_path())
    model = tokenizer.tokenizer.model
    whole = [t for t in tokenizer.tokenizer.get_vocab() if t.endswith(packing.WORD_END)]
    assert all([x.value for x in model.tokenize(t.removesuffix(packing.WORD_END))] == [t] for t in whole)


def test_a_tokenizer_keeps_few_runs_of_a_long_input_and_the_frequent_ones():
    tokenizer = packing.WordTokenizer(packing.vocabulary_path())
    for part in range(12):
        # Made-up words: one in every text and 50,000 that never come again.
        list(tokenizer.encode_all([" ".join(["often", *(f"w{part}x{i}" for i in range(50_000))])]))
        assert "often" in tokenizer.known
    assert len(tokenizer.known) <= 350_000


@pytest.mark.parametrize("limits", [packing.Limits(64), packing.Limits(64, 3, 64), packing.Limits(64, 8, 20)])
def test_packing_keeps_every_token_once_and_the_limits(limits):
    rng = random.Random(5)
    sizes = [rng.choice([1, 5, 30, 64, 200]) for _ in range(400)]
    pieces = [packing.Piece(i, 0, n, bytes([i % 251, 0, 0, 0]) * n, n, rng.randint(0, n)) for i, n in enumerate(sizes)]
    packed = list(packing.pack(pieces, limits))
    covered = Counter()
    for sequence in packed:
        assert 0 < sum(p.length for p in sequence) <= limits.tokens and len(sequence) <= limits.segments
        assert sum(p.loss(p.length) for p in sequence) <= limits.loss_tokens
        for p in sequence:
            assert len(p.ids) == 4 * p.length
            covered.update((p.doc_id, at) for at in range(p.start, p.start + p.length))
    assert len(covered) == sum(sizes) and set(covered.values()) == {1}
    if limits.segments > 8:
        assert len(packed) == -(-sum(sizes) // 64)


def test_packed_table_has_each_row_and_takes_an_empty_one(spark):
    docs = rows(spark, ODD_TEXTS, ids="clash", start="clash", loss_from="clash")
    found = packing.pack_texts(docs, packing.vocabulary_path()).collect()
    assert {r.doc_id for r in found} == set(range(len(ODD_TEXTS)))
    assert packing.pack_texts(docs.limit(0), packing.vocabulary_path()).count() == 0


def test_license_places_and_notices(spark):
    automaton = licenses.templates()
    phrases = {tuple(name.split()): label for name, label in licenses.LICENSE_NAMES.items()}
    parts = [f"{w} " for w in "GNU general public license apache cc by mit the of é - x".split()]
    for text in random_texts(parts, 2000, 2):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        found = automaton.scan(text)
        assert (found["n_words"], [(n["start"], n["label"]) for n in found["names"]]) == (len(words), places)
    changed = licenses.NOTICES["mit"].split()
    changed[20:22] = ["other"]
    (notice,) = automaton.scan("before it " + " ".join(changed))["notices"]
    assert notice["label"] == "mit" and notice["start"] == 2 and notice["covered"] > 0.9
    assert rows(spark, ODD_TEXTS).select(licenses.license_spans(F.col("text"))).count() == len(ODD_TEXTS)


PLAIN_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN_KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_by_form(spark):
    # Made-up addresses and numbers; the card number is a published test number.
    parts = [*"a1b2.@+-() _%é😀", "4111 1111 1111 1111", "1.2.3.4", "a@b.c", "+1 23 456-7890", "300.1.1.1"]
    docs = rows(spark, random_texts(parts, 3000, 4) + ODD_TEXTS + ["é a@b.c, 1.2.3.4 or +1 23 456-7890\n" * 200])
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in personal_data.find_in_documents(docs).collect():
        assert [tuple(s) for s in r.spans] == plain_spans(texts[r.doc_id]), repr(texts[r.doc_id])


def test_contexts_of_known_data_lead_to_new_identifiers_and_are_masked(spark):
    # Made-up contacts; the last one has no known form.
    texts = [f"Please write to contact id: user{i}@mail.example" for i in range(9)] + ["Please write to contact id: AB-7781-XQ", "version 20240101 of it"]
    docs = rows(spark, texts, spans="clash", kind="clash")
    masked = {r.doc_id: r for r in personal_data.mask_documents(docs).collect()}
    assert masked[9].text == "Please write to contact id: [ID]" and masked[9].spans == "clash"
    assert masked[0].text == "Please write to contact id: [EMAIL]" and masked[10].text == texts[10]
    assert personal_data.mask_documents(docs.union(docs)).count() == 2 * len(texts)
    assert personal_data.mask_documents(docs.limit(0)).count() == 0


def test_overlapping_spans_are_masked_together(spark):
    rng = random.Random(9)
    text = "".join(rng.choice("abcé😀 ") for _ in range(3000))
    data = [(text, [])]
    for count in (1, 5, 64, 65, 300):
        starts = sorted(rng.randrange(2900) for _ in range(count))
        data.append((text, [(start, rng.randrange(4), start + rng.choice([1, 3, 9, 90]), rng.choice(["email", "ip"])) for start in starts]))
    frame = spark.createDataFrame(data, "text string, spans array<struct<start: int, rank: int, end: int, kind: string>>")
    for r in frame.select("*", personal_data.mask(F.col("text"), F.col("spans")).alias("masked")).collect():
        expected, end = "", 0
        for span in r.spans:
            if span.start >= end:
                expected += r.text[end : span.start] + f"[{span.kind.upper()}]"
            end = max(end, span.end)
        assert r.masked == expected + r.text[end:]


def test_a_text_full_of_personal_data_is_masked(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@mail.example" for i in range(100_000))
    masked = personal_data.mask_documents(rows(spark, [text])).first().text
    assert masked == " ".join(["[EMAIL]"] * 100_000)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures(spark):
    docs = rows(spark, random_texts(["a ", "b ", "c\n", "#", "a b c\n", "é\t", "|"], 800, 6) + ODD_TEXTS, source="host")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in hosts.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])


def test_a_bad_host_takes_its_good_documents_along_but_small_ones_get_the_benefit_of_doubt(spark):
    good = " ".join(f"w{i}" for i in range(60))
    data = [("good", good)] * 40 + [("bad", "short")] * 30 + [("bad", good)] + [("small", "short")] + [("small", good)] + [(None, good)]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(data)], "doc_id long, source string, text string")
    kept = {(r.source, r.kept) for r in hosts.judge(docs).where("not base_failed").collect()}
    assert kept == {("good", True), ("bad", False), ("small", True), (None, True)}
    assert hosts.judge(docs.limit(0)).count() == 0


def test_token_counts_are_those_of_whole_texts(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    parts = ["a", "b", " ", "  ", "\n", "'", "'s", "1", "½", ".", "é", "日本", "。", "\t", "!", "\x1c", "\x85", "　", "😀", "<|endoftext|>", "<|", "endoftext"]
    texts = random_texts(parts, 3000, 9) + ["x" * 70_000, "日本語。" * 9000, " " * 50_000 + "a", "y 1 " * 20_000]
    monkeypatch.setattr(token_counts, "LONG_RUN", 5)
    counter = token_counts.TokenCounter(path, portion_bytes=100, remember=50)
    whole = counter.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert counter.count_all(texts) == [len(e.ids) for e in whole]
    counted = rows(spark, ODD_TEXTS).select(token_counts.count_column(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in counted] == [len(counter.tokenizer.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]


def plain_language(profiles, text):
    """Distances as the rule states them: how far each n-gram is out of place, or 300 where a profile lacks it."""
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    joined = f" {' '.join(words)} "
    grams = Counter(joined[i : i + n] for n in (1, 2, 3) for i in range(len(joined) - n + 1) if joined[i : i + n] != " ")
    pack = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    own = sorted(grams, key=lambda g: (-grams[g], pack(g)))[:300]
    distance = {lang: sum(abs(i - ranks[pack(g)]) if pack(g) in ranks else 300 for i, g in enumerate(own)) for lang, ranks in profiles.items()}
    best = min(sorted(distance), key=distance.get)
    return best, 1 - distance[best] / min(d for lang, d in distance.items() if lang != best)


def test_languages_follow_the_stated_distance():
    texts = {"en": "the cat sat on the mat and the dog ran off with it ", "de": "der hund und die katze sitzen auf der matte im haus ", "xx": "zzz qqq zz the "}
    learned = {lang: language.top_ranked(*language.count_ngrams(text)).tolist() for lang, text in texts.items()}
    profiles = language.LanguageProfiles.build(learned)
    ranks = {lang: {g: i for i, g in enumerate(grams)} for lang, grams in learned.items()}
    for text in random_texts(["the ", "der ", "katz", "zz ", "qq", "é", "½", "m", " ", "1", "und "], 500, 3):
        if any(map(str.isalpha, text)):
            found = profiles.identify(text)
            assert found[0] == plain_language(ranks, text)[0] and found[1] == pytest.approx(plain_language(ranks, text)[1])
        else:
            assert profiles.identify(text) == ("und", 0.0)
    assert profiles.identify("½ ² 12") == ("und", 0.0)


def test_notices_of_one_family_keep_their_own_label(spark):
    automaton = licenses.templates()
    for label, notice in licenses.NOTICES.items():
        assert [n["label"] for n in automaton.scan(f"before it {notice} and after")["notices"]] == [label]
    # More runs of one template lie between the halves of a notice than a short list of chains would hold.
    apart = [(10 + i, 400 - 20 * i, 4, 40) for i in range(6)]
    assert [(r["start"], r["end"]) for r in licenses.chain("x", [(0, 0, 10, 40), *apart, (17, 12, 20, 40)])] == [(0, 37)]
    own = rows(spark, ["all of this may be read by everyone who likes it"])
    found = own.select(licenses.license_spans(F.col("text"), {}, {"free": "this may be read by everyone"}).alias("s")).first()["s"]
    assert [n["label"] for n in found["notices"]] == ["free"]


def test_long_white_space_of_any_kind_is_encoded(ranks_path):
    bpe = byte_bpe.ByteBpe(ranks_path)
    for space in ("\xa0", "\x0b", "　", " \u2003"):
        for text in (f"a{space * 5000}b", f"a{space * 5000}", f"{space * 5000}\x1cb"):
            assert bpe.encode(text) == bpe.vocabulary.encode_ordinary(text)
    assert bpe.decode(bpe.encode("　" * 1_000_000 + "x")) == ("　" * 1_000_000 + "x").encode()


def test_short_examples_fill_sequences():
    pieces = [packing.Piece(i, 0, 2, bytes(8), 2, 0) for i in range(5000)]
    assert len(list(packing.pack(pieces, packing.Limits()))) == -(-10_000 // 2048)
