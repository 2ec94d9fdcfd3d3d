"""Laws that hold for any input: checked on generated rows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.text import tokenize
from revlens.operators import reviews as R
from revlens.operators import tokens as TK
from revlens.schemas import RAW_REVIEWS

# Made-up text drawn from Han characters, Latin letters, digits, spaces, punctuation and emoji.
PIECES = st.sampled_from(list("好吃湯麵店很香 \n\t,.!?，。！abcXYZ019") + ["👍", "❤️", "é"])
TEXTS = st.lists(st.lists(PIECES, max_size=40).map("".join), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokens_rejoin_to_the_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", tokenize("text").alias("tokens")).collect():
        assert "".join(row["tokens"]) == row["text"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(1, 50), max_size=80), min_size=1, max_size=10), st.integers(1, 70))
def test_padding_has_fixed_size_and_keeps_the_tail(spark, arrays, maxlen):
    df = spark.createDataFrame([(a,) for a in arrays], "a array<int>")
    for row in df.select("a", TK.pad_sequence("a", maxlen).alias("p")).collect():
        a = row["a"]
        assert len(row["p"]) == maxlen
        assert row["p"] == (a[-maxlen:] if len(a) >= maxlen else a + [0] * (maxlen - len(a)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 40), st.sampled_from(["1", "2", "3", "4", "5"])),
                min_size=1, max_size=60))
def test_balancing_keeps_ceil_tenth_of_positives_per_place(spark, rows):
    raw = spark.createDataFrame([(1, p, s, star, "", f"t{s}") for p, s, star in rows], RAW_REVIEWS)
    cleaned = R.clean_exported_reviews(raw)
    corpus = R.balance_corpus(cleaned).repartition(3)
    distinct = {(p, s, star) for p, s, star in rows}
    for place in {p for p, _, _ in rows}:
        n_pos = sum(1 for p, _, star in distinct if p == place and star in ("4", "5"))
        n_neg = sum(1 for p, _, star in distinct if p == place and star in ("1", "2"))
        kept = corpus.filter(F.col("place_no") == place).groupBy("label").count().collect()
        got = {r["label"]: r["count"] for r in kept}
        assert got.get("pos", 0) == math.ceil(n_pos / 10)
        assert got.get("neg", 0) == n_neg


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(list("abcdefg好吃😀")), max_size=6), min_size=1, max_size=20))
def test_vocabulary_ids_are_dense_and_decode_inverts_encode(spark, token_lists):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(token_lists)], "k int, tokens array<string>")
    vocab = TK.build_vocabulary(df)
    ids = sorted(r["token_id"] for r in vocab.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert [r["token"] for r in vocab.orderBy("token_id").collect()] == sorted(
        {t for ts in token_lists for t in ts}, key=lambda t: t.encode("utf-8"))
    encoded = TK.encode_tokens(df, vocab)
    decoded = TK.decode_ids(encoded.select("k", "token_ids"), vocab)
    got = {r["k"]: r["text_out"] for r in decoded.collect()}
    assert got == {i: "".join(t) for i, t in enumerate(token_lists)}
