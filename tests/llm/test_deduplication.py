"""Deduplication across documents against brute force, on small corpora made up for the tests."""

import hashlib
import random

import pytest

from revlens.llm import exact_substrings, fuzzy_passages, near_duplicates
from revlens.operators import components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vé") for b in ("ra", "li", "mo", "nu", "pe", "st", "x", "zi")]


@pytest.fixture(scope="module")
def corpus():
    """Documents with near copies, exact copies and shared passages, and a few odd rows."""
    rng = random.Random(9)
    text = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage, base, rows = text(70), text(90), []
    for i in range(60):
        words = text(rng.randint(5, 120))
        if i % 4 == 0:
            words = base[:]
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(90)] = rng.choice(WORDS)
        elif i % 4 == 1:
            at = rng.randint(0, len(words))
            words = words[:at] + passage + words[at:]
        rows.append((i, " ".join(words)))
    return rows + [(60, None), (61, ""), (62, " \n"), (63, "kara"), (64, "kara"), (65, rows[1][1]), (66, "kara " * 200)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x") for i, t in corpus] + [(None, corpus[0][1], "x")],
                                 "doc_id long, text string, doc string")


def test_near_duplicates_match_brute_force(spark, corpus, docs):
    sets = {}
    for i, text in corpus:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a] = component[b]
                    changed = True
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert len(got) == len(corpus) + 1 and got[None]["kept"] and got[None]["component_id"] is None
    for i, _ in corpus:
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(sets[i]), component[i], component[i] == i)


def test_large_buckets_are_compared_in_blocks(spark, corpus, docs):
    whole = near_duplicates.near_duplicate_components(docs).select("doc_id", "component_id")
    blocks = near_duplicates.near_duplicate_components(docs, settings=near_duplicates.Matching(bucket_block=3))
    assert sorted(map(str, whole.collect())) == sorted(map(str, blocks.select("doc_id", "component_id").collect()))


@pytest.mark.parametrize("max_segments", [2000, 1])
def test_exact_substrings_match_brute_force(spark, corpus, docs, monkeypatch, max_segments):
    monkeypatch.setattr(exact_substrings, "MAX_SEGMENTS", max_segments)
    got = {r["doc_id"]: r for r in exact_substrings.remove_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in corpus:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert bytes(got[i]["kept"]) == kept and got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (len(gone), sum(k - 1 not in gone for k in gone))
    assert got[None]["n_removed"] == 0


def test_fuzzy_passages_leave_the_first_and_cut_the_rest(spark, corpus, docs):
    got = {r["doc_id"]: r for r in fuzzy_passages.remove_repeated_passages(docs).collect()}
    first = dict(corpus)[1].split()
    for i, text in corpus:
        if i % 4 == 1 and 1 < i < 60:
            assert 60 <= got[i]["words_removed"] <= 90
        elif i in (0, 1, 2, 3, 60, 61, 62, 63, 64) or i % 4 > 1 and i < 60:
            assert got[i]["text"] == text and got[i]["words_removed"] == 0
    assert len(first) >= 70 and got[65]["text"] == "" and got[None]["text"] == corpus[0][1]


def test_fenwick_chain_takes_the_collinear_matches():
    matches = [(0, 100), (10, 110), (15, 40), (20, 121), (30, 130)]
    chains = fuzzy_passages.chain_matches(matches, fuzzy_passages.Passages())
    assert chains == [[(0, 100), (10, 110), (20, 121), (30, 130)]]


def words_removed(spark, texts):
    """Of documents given as lists of words, how many words of each are removed."""
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    return [r["words_removed"] for r in fuzzy_passages.remove_repeated_passages(table).orderBy("doc_id").collect()]


def fresh(name, n):
    """Words that stand nowhere else."""
    return [f"{name}{i}" for i in range(n)]


def test_passages_after_a_long_gap_are_cut_too(spark):
    one, two = fresh("a", 300), fresh("b", 150)
    assert words_removed(spark, [one + fresh("x", 100) + two, one + fresh("y", 100) + two]) == [0, 450]


def test_passages_around_a_dissimilar_gap_are_judged_apart(spark):
    one, two = fresh("a", 50), fresh("b", 50)
    assert words_removed(spark, [one + fresh("x", 30) + two, one + fresh("y", 30) + two]) == [0, 100]


def test_passages_of_phrases_that_stand_elsewhere_are_cut(spark):
    passage = fresh("p", 60)
    phrases = [passage[i:i + n] for n in (4, 5) for i in range(61 - n)]
    copies = [fresh(name, 30) + passage + fresh(name * 2, 30) for name in "uv"]
    assert words_removed(spark, phrases + copies)[-2:] == [0, 60]


@pytest.mark.parametrize("percent, least", [(5, 40), (10, 40), (20, 34)])
def test_edited_passages_are_found(spark, percent, least):
    rng, texts = random.Random(percent), []
    for i in range(40):
        passage = fresh(f"p{i}x", 80)
        texts.append(fresh(f"a{i}x", 50) + passage + fresh(f"b{i}x", 50))
        for at in rng.sample(range(80), 80 * percent // 100):
            passage[at] = f"e{i}x{at}"
        texts.append(fresh(f"c{i}x", 50) + passage + fresh(f"d{i}x", 50))
    removed = words_removed(spark, texts)
    assert not any(removed[::2]) and max(removed) <= 80 and sum(n >= 50 for n in removed[1::2]) >= least


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    assert exact_substrings.remove_repeated_bytes(empty).count() == 0
    assert fuzzy_passages.remove_repeated_passages(empty).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    rng = random.Random(4)
    copied, alone = (" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(2))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, alone), (3, copied)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, copied), (2, alone)])
    removed = sorted((r["doc_id"], r["n_removed"]) for r in exact_substrings.remove_repeated_bytes(docs).collect())
    assert removed == [(1, 0), (2, 0), (2, 0), (3, len(copied.encode()))]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_pairs_are_not_broadcast(spark):
    sets = spark.range(100).selectExpr("id AS doc", "binary('') AS shingles")
    plan = plan_of(near_duplicates.verified_pairs(spark.range(10).selectExpr("id AS a", "id + 1 AS b"), sets, 85))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rounds_of_components_broadcast_nothing(spark, monkeypatch):
    plans, store = [], components._stored
    monkeypatch.setattr(components, "_stored", lambda links: plans.append(plan_of(links)) or store(links))
    found = components.connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    assert {r["component"] for r in found.collect()} == {0}
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
