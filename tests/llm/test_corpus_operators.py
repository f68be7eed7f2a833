"""Corpus operators against plain versions of the same results, on small rows made here."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemask.llm import (decontamination, fingerprints, language_model, mixing, near_duplicates, personal_data,
                          repeated_passages, revisits, token_files, toxicity)
from telemask.llm.storage import saved

WORDS = [a + b for a in ("ka", "lo", "mi", "ner", "tus", "vo") for b in ("ra", "den", "sil", "pom", "x", "qui", "é")]


def text(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents(spark, texts, **columns):
    """Documents 0.. with an extra column whose name an operator might use itself."""
    rows = [(i, t, "en", columns.get("source", lambda i: f"s{i % 3}")(i), len(t or ""), 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")


@pytest.fixture(scope="module")
def odd_texts():
    base = text(1, 120)
    return [base, None, "", base, "!!", text(2, 90), " ".join([*base.split()[:60], "other", *base.split()[61:]]), text(3, 4), "a", text(4, 30_000), text(5, 40) + " " + base]


def test_near_duplicates_share_a_class(spark, odd_texts):
    docs = documents(spark, odd_texts)
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert found[0] == found[3] == found[6] == 0 and found[1] == found[2] == 1
    assert all(found[i] == i for i in (4, 5, 7, 8, 9, 10))
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9, 10]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids_are_documents_of_their_own(spark):
    """Different texts stay when near copies go and when sources are mixed; real copies go once."""
    rows = [(None, text(31, 80)), (None, text(32, 80)), (5, text(33, 80)), (5, text(34, 80)), (5, text(34, 80)), (3, text(34, 80)), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = near_duplicates.keep_one_of_each_class(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {*rows[:3], rows[5], rows[6]} and len(kept) == 5
    mixed = mixing.mix_documents(docs).collect()
    assert {(r.doc_id, r.text) for r in mixed} == set(rows[:6]) and len(mixed) == 6


def test_copies_in_a_chain_are_linked(spark):
    words = text(7, 300).split()
    chain = [" ".join([*("new%d" % j for j in range(8 * i)), *words[8 * i :]]) for i in range(8)]
    found = near_duplicates.near_duplicate_classes(documents(spark, chain)).collect()
    assert {c for _, c in found} == {0}


def test_pairs_are_linked_within_families_of_similar_texts(spark):
    common, texts = text(21, 300).split(), []
    for i in range(80):  # two texts of one i are about 0.85 alike, others at most 0.7
        own = text(1000 + i, 60).split()
        texts += [" ".join(common + own), " ".join([*common[:100], *text(2000 + i, 21).split(), *common[121:], *own])]
    found = dict(near_duplicates.near_duplicate_classes(documents(spark, texts)).collect())
    assert found == {i: i // 2 * 2 for i in range(160)}


@pytest.mark.parametrize("most_texts", [repeated_passages.MOST_TEXTS, 8])
def test_repeated_passages_match_a_plain_search(spark, odd_texts, most_texts):
    def plain(texts):
        data, first = [(t or "").encode() for t in texts], {}
        for i, b in enumerate(data):
            for k in range(len(b) - 49):
                first.setdefault(b[k : k + 50], i)
        for i, b in enumerate(data):
            gone = np.zeros(len(b), bool)
            for k in range(len(b) - 49):
                if first[b[k : k + 50]] < i:
                    gone[k : k + 50] = True
            yield i, bytes(np.frombuffer(b, np.uint8)[~gone])

    texts = [*odd_texts, "z" * 300, "z" * 120, "ab" * 40 + "z" * 60]
    texts += [f"{text(i % 25, 9)} {text(30, 20)} {text(i, 9)}" for i in range(40, 80)]  # a passage with other text around it
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.cut_repeats(documents(spark, texts), most_texts).collect()}
    assert got == dict(plain(texts))
    assert repeated_passages.cut_repeats(documents(spark, texts).limit(0)).count() == 0


def test_suffix_order_is_lexicographic():
    pick = random.Random(3)
    for _ in range(200):
        texts = ["".join(pick.choice("ab") for _ in range(pick.randint(1, 9))) for _ in range(pick.randint(1, 5))]
        order = repeated_passages.suffix_order(texts)
        assert [texts[i][k:] for i, k in order] == sorted(t[k:] for t in texts for k in range(len(t)))


def test_rearranged_benchmark_items_are_found(spark):
    item = text(11, 40).split()
    moved = " ".join([*item[20:30], *item[:10], *item[30:], *item[10:20]])
    docs = documents(spark, [text(12, 500) + " " + moved + " " + text(13, 50), text(14, 3000), None, "", " ".join(item[:8])])
    benchmark = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(item)), (6, None), (7, "of the")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.covered_words) for r in found] == [(0, 5, 40)]
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.schema == docs.schema and sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4]


def test_tokens_survive_a_round_trip(spark, odd_texts):
    from telemask.llm.tokens import Encoder
    library = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)).library
    texts = [*odd_texts, "It's 3½ 'select\x85x", "<|endoftext|> İ 日本"]
    got = {r.doc_id: r for r in token_files.token_checksums(documents(spark, texts)).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_files_keep_the_order_of_the_mix(spark):
    mix = mixing.mix_documents(documents(spark, [text(i, 50 + i) for i in range(60)]), shard_words=1000)
    stored = corpus_pipeline.write_tokens(spark, saved(mix, "mix"), "").orderBy("start").collect()
    assert [r.doc_id for r in stored] == [r.doc_id for r in mix.collect()]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(30))])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths[0] == 0 and lengths.max() <= 8 and sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_mix_meets_its_targets(spark, odd_texts):
    docs = documents(spark, [*odd_texts, *(text(i, 50 + i) for i in range(60))], source=lambda i: [None, "a", "b", "c"][i % 4])
    rows = mixing.plan_mix(docs, shard_words=20_000).collect()
    by_source = {}
    for r in rows:
        taken = sum(t.words for t in r.takes)
        assert taken <= 3 * r["size"]
        by_source[r.target] = by_source.get(r.target, 0) + taken
    assert all(abs(target - taken) <= 1 for target, taken in by_source.items())
    mixed = mixing.mix_documents(docs, shard_words=20_000)
    assert mixed.schema == docs.schema
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(by_source.values())
    assert mixing.targets([10, 0, 90], [5, 1, 1]) == [30.0, 0.0, 70.0]


def test_toxicity_generalizes_to_unseen_texts(spark):
    bad = ["grum", "grumble", "grumpf"]  # invented words that mark the toxic examples
    texts = [text(i, 60) + (f" {bad[i % 3]} {bad[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = dict(toxicity.score_toxicity(docs, model).collect())
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] < toxicity.THRESHOLD
    kept = toxicity.reject_toxic(docs, model)
    assert kept.schema == docs.schema and kept.count() == 302
    assert set(dict(toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).collect()).values()) == {0.0}


def test_toxicity_training_needs_little_memory_for_many_examples(spark):
    # Invented words: examples of both kinds have their own.
    docs = spark.range(12_000).selectExpr("id AS doc_id", """array_join(transform(sequence(1, 12), i ->
        concat(if(id % 4 = 0, 'grum', 'plain'), char(97 + abs(hash(id, i)) % 26), char(97 + abs(hash(i, id)) % 26))), ' ') AS text""")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    tracemalloc.start()
    try:
        model = toxicity.train(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    inputs = 12_000 * len(model.weights) * np.dtype(np.float32).itemsize
    assert len(model.voters) == toxicity.VOTERS and peak < 2.5 * inputs


def test_personal_data_is_found_where_the_rules_miss_it(spark):
    card, other = "4111111111111111", "5500005555555559"  # well-known test numbers
    texts = [f"{card} ok. later {card} {other} end"] * 3 + [f"pay {card} or {other}, mail x.y@example.org, +1 (555) 010-9999, 10.0.0.7"] * 60 + [None, "", "no data 12"]
    docs = documents(spark, texts)
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert [s.kind for s in found[5] if s.by_rule] == ["card", "card", "email", "phone", "ip"]
    assert any(not s.by_rule and texts[0][s.start : s.end] == card for s in found[0])
    assert found[63] == found[64] == found[65] == []


def test_texts_without_digits_hold_no_personal_data(spark):
    docs = documents(spark, ["only words", None, "", "@"])
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    assert [r.spans for r in found] == [[]] * 4


def test_scores_favour_predictable_texts(spark, odd_texts):
    got = {r.doc_id: r for r in language_model.backoff_scores(documents(spark, odd_texts)).collect()}
    assert got[1].log_score == got[2].log_score == 0 and got[1].n_words == 0
    assert got[0].log_score / got[0].n_words > got[5].log_score / got[5].n_words
    assert got[0].n_full == 118


def test_fingerprints_of_edited_texts(spark, odd_texts):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, odd_texts)).collect()}
    assert got[0].fingerprint == got[3].fingerprint and got[1].fingerprint == got[2].fingerprint
    texts = [t or "" for t in odd_texts]

    def pieces(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}

    for i, own in enumerate(texts):
        half = len(own) // 2
        edited = own[: len(own) - half] + texts[i - 1][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = pieces(own), pieces(edited)
        assert got[i].near_edited == (1.0 if own == edited else len(a & b) / min(len(a), len(b)) if a and b else 0.0)
    assert 0.2 < got[10].near_edited < 0.8 and 0.9999 < got[9].near_edited < 1.0  # a half is contained but for the word it is cut in


def test_short_texts_are_alike_as_far_as_they_share_shingles(spark):
    texts = [text(i, 24) for i in range(40)] + ["!!", "??"]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, texts)).collect()}
    assert all(got[i].near_edited > 0.1 for i in range(40)) and got[41].near_next == 0


def test_revisits_take_the_latest_earlier_response(spark):
    tag = lambda v: [("ETag", v), ("Content-Type", "text/html")]
    rows = [(1, "response", "http://www.Example.org:80/a/?b=2&a=1&utm_source=x#top", 10, tag("1"), "old"), (2, "response", "https://example.org/a?a=1&b=2", 20, tag("2"), "new"),
            (3, "revisit", "http://example.org/a?b=2&a=1", 20, tag("W/1"), None), (4, "revisit", "http://example.org/a?a=1&b=2", 30, [("etag", "2"), ("Age", "5"), ("Content-Type", "x")], None),
            (5, "revisit", "http://example.org/a?a=1&b=2", 31, tag("9"), None), (6, "revisit", "http://example.org/other", 40, tag("1"), None), (7, "revisit", None, 40, None, None)]
    captures = spark.createDataFrame(rows, "record_id long, record_type string, url string, at int, headers array<struct<name: string, value: string>>, payload string")
    got = {r.record_id: r for r in revisits.resolve_revisits(captures.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {k: (r.response_id, r.outcome, r.payload) for k, r in got.items()} == {
        3: (1, "merged", "old"), 4: (2, "merged", "new"), 5: (2, "changed", None), 6: (None, "missing", None), 7: (None, "missing", None)}
    assert [tuple(h) for h in got[4].headers] == [("Content-Type", "text/html"), ("etag", "2"), ("Age", "5")]
