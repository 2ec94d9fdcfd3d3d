"""Operators that look at one document at a time, on small texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import bpe, fingerprints, packing, quality_classifier, quality_rules, url_filter

# Made-up texts: NULL, empty, blank, repeated, with special tokens, odd white space and emoji.
ODD = [None, "", " \n\t", "word", "same text twice", "same text twice", "a<|endoftext|>b <|endoftext|>", "don't 'S 12ab",
       "x\u00a0y\u3000 z\x1c\x85q  ", "\U0001F389\U0001F389 é́ ½", "na " * 300, "line one here\nline one here\n\n"]


def odd_docs(spark):
    """Odd texts with a NULL id, a repeated row, and a column named like a result."""
    rows = [(i, text, "a", 0) for i, text in enumerate(ODD)] + [(None, "no id", None, 1), (3, "word", "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_repetition_matches_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        start = rng.randint(0, 10)
        texts.append(" ".join(words + words[start:start + rng.randint(0, 20)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.measure_repetition(docs).collect():
        words = texts[row["doc_id"]].split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_repetition_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = quality_rules.measure_repetition(docs).collect()
    assert len(rows) == docs.count() and not any(r["kept"] for r in rows)
    assert {r["doc_id"]: r["n_dup_lines"] for r in rows}[11] == 1
    assert quality_rules.drop_repetitive(docs).columns == docs.columns
    assert quality_rules.measure_repetition(docs.limit(0)).count() == 0


def test_fingerprints_choose_the_rightmost_minimum():
    winnower = fingerprints.Winnower(4, 5)
    for text in ["abcabcabcabcabcabc", "aaaaaaaaaaaaaaaaaaaa", "the quick brown fox jumps over the dog", "ab"]:
        size, chosen = 5, []
        hashes = [winnower.choose(text[i:i + 4])[0][0] for i in range(max(len(text) - 3, 1))]
        for i in range(max(len(hashes) - size + 1, 1)):
            window = range(i, min(i + size, len(hashes)))
            best = min(window, key=lambda j: (hashes[j], -j))
            chosen += [best] if not chosen or chosen[-1] != best else []
        assert winnower.choose(text)[1].tolist() == chosen


def test_fingerprints_of_odd_rows(spark):
    docs = odd_docs(spark).withColumn("copy", F.col("text"))
    rows = fingerprints.fingerprint_versions(docs, "doc_id", "text", ["copy"]).collect()
    assert len(rows) == docs.count()
    assert all(r["like_copy"] == 1.0 and r["fingerprint"] == r["fingerprint_copy"] for r in rows)


def test_encoding_equals_the_tokenizers_library(spark):
    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    docs = odd_docs(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in bpe.encode_texts(docs, path).collect():
        expected = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["token_ids"] == expected and row["n_tokens"] == len(expected)
        decoded = library.decode(expected, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_classifier_learns_and_scores_odd_rows(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma"]
    rows = [(i, " ".join(rng.choice(words) + ("!!" if i % 3 == 0 else "") for _ in range(30)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (1, None), (10**9, 1)], "a long, b int"))
    weights = quality_classifier.train_quality_weights(docs.drop("quality"), labels.filter("doc_id < 200 or doc_id is null"))
    scored = quality_classifier.score_quality(docs, weights).join(docs, "doc_id").filter("doc_id >= 200").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.95 * len(scored)
    odd = quality_classifier.score_quality(odd_docs(spark), weights).collect()
    assert len(odd) == len(ODD) + 2 and all(0 <= r["score"] <= 1 for r in odd)
    untrained = quality_classifier.train_quality_weights(docs, labels.limit(0))
    assert not untrained.any()


def test_packing_fills_and_keeps_apart(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 250), f"s{rng.randint(0, 9) if i % 3 else 0}") for i in range(400)] + [(400, None, "s1"), (401, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.pack_documents(docs, capacity=100, group_size=150).collect()
    source, bins, words = {r[0]: r[2] for r in rows}, {}, {}
    for p in placed:
        words[p["doc_id"]] = words.get(p["doc_id"], 0) + p["n_words"]
        if p["n_words"]:
            bins.setdefault(p["bin_id"], []).append(p)
    assert words == {r[0]: len((r[1] or "").split()) for r in rows}
    for pieces in bins.values():
        pieces.sort(key=lambda p: p["bin_offset"])
        ends = [p["bin_offset"] + p["n_words"] for p in pieces]
        assert ends[-1] <= 100 and all(a == b["bin_offset"] for a, b in zip([0, *ends], pieces))
        assert len({source[p["doc_id"]] for p in pieces}) == len(pieces)


def test_best_fit_takes_the_tightest_compatible_bin():
    # Bins of 10 with room for 4 and 3 words; the piece of 3 conflicts with the tightest by source.
    assert packing.best_fit([7, 6, 3], [1, 2, 1], [0, 0, 0], 10) == [(0, 0), (1, 0), (1, 6)]
    assert packing.best_fit([7, 6, 3], [0, 0, 0], [0, 0, 0], 10) == [(0, 0), (1, 0), (0, 7)]


@pytest.mark.parametrize(("url", "expected"), [
    ("http://A.Example.net/en/x?q", ("a.example.net", "/en/x", "example.net/en/", "allow")),
    ("https://b.net/", ("b.net", "/", "net/", "block")), ("http://b.net", ("b.net", "", None, "allow")),
    ("//no", ("", "", None, "allow")), (None, ("", "", None, "allow")), ("x://internet/a", ("internet", "/a", None, "allow"))])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    outcomes = spark.createDataFrame([], "page_id long, good int")
    row = url_filter.judge_urls(pages, outcomes).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected


def test_reputation_is_shrunk_towards_the_domain(spark):
    pages = [(i, f"http://{'bad' if i < 60 else 'good'}.org/{i}") for i in range(120)] + [
        (200, "http://new.bad.org/"), (201, "http://new.good.org/"), (None, "http://bad.org/x")]
    outcomes = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(None, 1), (5, None)], "page_id long, good int")
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules=()).collect()
    verdict = {r["page_id"]: (r["verdict"], r["good_share"]) for r in rows}
    assert len(rows) == len(pages) and verdict[0][0] == "block" and verdict[100][0] == "allow"
    assert verdict[0][1] < verdict[200][1] < verdict[201][1] < verdict[100][1]


def test_addresses_have_a_reputation_of_their_own_and_ports_share_it(spark):
    pages = [(i, f"http://{'10.0.3.4' if i < 60 else 'good.org'}/{i}") for i in range(120)] + [
        (200, "http://99.9.3.4/"), (201, "http://me@10.0.3.4:8080/"), (202, "http://good.org:81/"), (203, "http://[::1]:80/")]
    outcomes = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(300, 1)], "page_id long, good int")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules=()).collect()}
    assert rows[201]["host"] == "me@10.0.3.4:8080" and rows[202]["host"] == "good.org:81"
    assert rows[201]["verdict"] == rows[0]["verdict"] == "block" and rows[201]["good_share"] == rows[0]["good_share"]
    assert rows[202]["good_share"] == rows[100]["good_share"]
    assert rows[200]["good_share"] > rows[0]["good_share"] and rows[200]["good_share"] == rows[203]["good_share"]


def test_long_documents_are_dealt_into_many_groups(spark):
    docs = spark.createDataFrame([(i, "w " * 5000, None) for i in range(4)], "doc_id long, text string, source string")
    placed = packing.pack_documents(docs, capacity=10, group_size=100).collect()
    assert len(placed) == 2000 and sum(p["n_words"] for p in placed) == 20000
    assert len({p["bin_id"] >> 32 for p in placed}) == 20
    assert packing.pack_documents(docs.limit(0)).count() == 0
