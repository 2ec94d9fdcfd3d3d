"""Hand-worked cases for the building blocks, on small made-up rows."""

from pyspark.sql import functions as F
from pyspark.sql import types as T
from revlens.functions.text import ORIGINAL_MARKER as OM, TRANSLATION_MARKER as TM, tokenize
from revlens.operators import reviews as R
from revlens.operators import tokens as TK
from revlens.plans.corpus import split_rows
from revlens.plans.places import batch_name
from revlens.schemas import RAW_REVIEWS
from revlens.sources.csv_io import write_places_csv
from revlens.sources.row_positions import chosen_rows, position

CLEAN_CASES = [  # place, seq, star, comment, expected text or None when dropped, in corpus
    (1, 1, "5", "", None, False),
    (1, 2, "4", f"{TM}湯很香{OM}Nice soup", "湯很香", True),
    (1, 3, "5", "麵很Q", "麵很Q", False),
    (1, 4, "3", "還行 ", "還行 ", False),
    (1, 5, "2", " ", " ", True),
    (1, 6, "1", f"a{TM}b{TM}c", f"ab{TM}c", True),
    (1, 7, "1", f"{OM}x", "", True),
    (2, 1, "5", "麵很Q", "麵很Q", True),
]


def raw_rows(spark, rows):
    return spark.createDataFrame([(1, p, s, star, "1 天前", c) for p, s, star, c in rows], RAW_REVIEWS)


def test_clean_label_balance_cases(spark):
    raw = raw_rows(spark, [(p, s, star, c) for p, s, star, c, _, _ in CLEAN_CASES])
    cleaned = {(r["place_no"], r["review_seq"]): r["text"] for r in R.clean_exported_reviews(raw).collect()}
    assert cleaned == {(p, s): t for p, s, _, _, t, _ in CLEAN_CASES if t is not None}
    corpus = R.balance_corpus(R.clean_exported_reviews(raw))
    assert sorted((r["place_no"], r["review_seq"]) for r in corpus.collect()) == \
        sorted((p, s) for p, s, _, _, _, keep in CLEAN_CASES if keep)
    assert {r["label"]: r["n"] for r in R.label_counts(corpus).collect()} == {"neg": 3, "pos": 2}
    places = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "batch_id long, place_no long")
    yields = {r["place_no"]: (r["n_effective"], r["n_empty"], r["n_pos"])
              for r in R.review_yield(raw, places).collect()}
    assert yields == {1: (6, 1, 2), 2: (1, 0, 1), 3: (0, 0, 0)}


def test_balance_keeps_every_tenth_positive(spark):
    raw = raw_rows(spark, [(1, s, "5", f"t{s}") for s in range(1, 22)])
    kept = sorted(r["review_seq"] for r in R.balance_corpus(R.clean_exported_reviews(raw)).collect())
    assert kept == [1, 11, 21]


def test_tokens_padding_and_one_hot(spark):
    # Made-up review text mixing Han, Latin with digits, punctuation and an emoji.
    df = spark.createDataFrame([("好吃 DIY50元!!👍",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["好", "吃", " ", "DIY50", "元", "!", "!", "👍"]
    ids = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5, 6],), ([],)], "a array<int>")
    assert [r[0] for r in ids.select(TK.pad_sequence("a", 4)).collect()] == [[1, 2, 0, 0], [3, 4, 5, 6], [0, 0, 0, 0]]
    labels = spark.createDataFrame([(0,), (1,)], "k int")
    assert [r[0] for r in labels.select(TK.one_hot("k", 2)).collect()] == [[1, 0], [0, 1]]


def test_unknown_tokens_drop_before_encoding(spark):
    vocab = spark.createDataFrame([("a", 1), ("b", 2)], "token string, token_id int")
    rows = spark.createDataFrame([(1, ["b", "x", "x", "a", "b"]), (2, ["x"]), (3, [])], "k int, tokens array<string>")
    got = {r["k"]: r["token_ids"] for r in TK.encode_tokens(rows, vocab).collect()}
    assert got == {1: [2, 1, 2], 2: [], 3: []}
    decoded = {r["k"]: r["text_out"] for r in TK.decode_ids(
        spark.createDataFrame([(1, [2, 1, 2, 0]), (2, [0, 0])], "k int, token_ids array<int>"), vocab).collect()}
    assert decoded == {1: "bab", 2: ""}


def test_padding_length_uses_rounded_share(spark):
    for ones, nines, want in ((179, 21, 1), (178, 22, 9)):
        lengths = spark.createDataFrame([(1,)] * ones + [(9,)] * nines, "length int")
        profile = TK.length_profile(TK.length_histogram(lengths))
        assert TK.length_quantile(profile).first()["length"] == want


def test_holdout_size_is_ceiling_of_a_tenth(spark):
    rows = spark.createDataFrame([(i, f"t{i}") for i in range(25)], "k int, text string")
    split = split_rows(rows.checkpoint())
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"test": 3, "train": 22}


def test_holdout_is_exact_among_copies(spark):
    # Made-up rows, most of them copies of one: no hash tells the copies apart.
    rows = spark.createDataFrame([(0, "same")] * 70 + [(i, f"t{i}") for i in range(30)], "k int, text string").repartition(7)
    split = split_rows(rows.checkpoint(), 0.5)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 50, "train": 50}
    others = split_rows(rows.repartition(3).checkpoint(), 0.5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, others.collect()))


def test_token_counts_by_row_and_occurrence(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), (["b"],), (["b"],), ([],), (None,)], "tokens array<string>")
    assert sorted(map(tuple, TK.token_counts(rows).collect())) == [("a", 1, 1), ("b", 4, 3)]


def test_chosen_rows_are_read_from_their_places(spark, tmp_path):
    stored = spark.range(100).select(F.col("id").alias("n"), F.concat(F.lit("page "), "id").alias("html")).repartition(4)
    stored.write.parquet(str(tmp_path / "pages"))
    pages = spark.read.parquet(str(tmp_path / "pages"))
    pages.filter("n % 7 = 0").select(F.col("n").alias("wanted"), position().alias("at")).select("wanted", "at.*").write.parquet(
        str(tmp_path / "chosen"))
    chunks = [chunk.collect() for chunk in chosen_rows(spark, pages.schema, spark.read.parquet(str(tmp_path / "chosen")), 1)]
    assert len(chunks) > 1  # one per file that holds a chosen row
    assert sorted(tuple(r) for chunk in chunks for r in chunk) == [(n, f"page {n}", n) for n in range(0, 100, 7)]


def test_batches_of_one_name_keep_their_places_apart(spark, tmp_path):
    # Made-up places of two batches that got the same folder name.
    places = spark.createDataFrame([("noodles", 1, 1, "甲"), ("noodles", 2, 1, "乙")],
                                   "batch_name string, batch_id long, place_no long, name string")
    for column in ("rating", "review_count", "price_level", "category", "feature", "address"):
        places = places.withColumn(column, F.lit(None).cast("string"))
    write_places_csv(places, str(tmp_path / "places"))
    for batch, name in ((1, "甲"), (2, "乙")):
        text = "".join(f.read_text() for f in (tmp_path / "places").glob(f"batch_name=noodles/batch_id={batch}/*.csv"))
        assert text.count("\n") == 2 and name in text


def test_rank_within_a_dominant_group_matches_sorting(spark):
    from revlens.operators.ranking import rank_within_groups

    # One group holds most rows, with many ties on the leading order column.
    rows = [("big", i % 7, i) for i in range(3000)] + [("small", i % 3, i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, score int, k int").repartition(5)
    ranked = rank_within_groups(df, ["g"], [F.col("score").desc(), F.col("k")], "rank")
    got = {(r["g"], r["k"]): r["rank"] for r in ranked.collect()}
    want = {}
    for g in ("big", "small"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i for i, r in enumerate(members, start=1)})
    assert got == want


def test_single_characters_are_looked_up_where_they_stand(spark):
    vocab = spark.createDataFrame([("好", 1), ("😀", 2), ("pizza", 3), ("wifi", 4)], "token string, token_id int")
    rows = spark.createDataFrame(
        [(1, ["好", "pizza", "吃", "😀", "wifi", "好", "pizza"]), (2, ["好", "😀"]), (3, ["good", "吃"]), (4, []), (5, None)],
        "k int, tokens array<string>")
    known = rows.select("k", TK._lookup_characters("tokens", "token", "token_id", vocab).alias("ids"))
    assert {r["k"]: r["ids"] for r in known.filter("k < 5").collect()} == {
        1: [1, None, None, 2, None, 1, None], 2: [1, 2], 3: [None, None], 4: []}
    encoded = TK.encode_tokens(rows.union(rows), vocab, in_place=True)
    assert encoded.columns == ["k", "tokens", "token_ids"]
    assert sorted((r["k"], r["token_ids"]) for r in encoded.collect()) == sorted(
        [(1, [1, 3, 2, 4, 1, 3]), (2, [1, 2]), (3, []), (4, []), (5, [])] * 2)
    assert {r["k"]: r["text_out"] for r in TK.decode_ids(encoded, vocab).collect()} == {
        1: "好pizza😀wifi好pizza", 2: "好😀", 3: "", 4: "", 5: ""}


def test_a_split_by_the_hash_of_whole_rows_needs_no_other_columns(spark):
    from revlens.plans.corpus import row_hash

    rows = spark.range(200).selectExpr("id", "concat('text ', id) AS text").checkpoint()
    slim = rows.select("id", row_hash(rows, 42).alias("h")).checkpoint()
    whole, kept = split_rows(rows), split_rows(slim, hashed=F.col("h"))
    assert sorted(map(tuple, whole.select("id", "split").collect())) == sorted(map(tuple, kept.select("id", "split").collect()))
