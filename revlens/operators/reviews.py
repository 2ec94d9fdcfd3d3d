"""Reviews: from stored pages or exported rows to cleaned reviews and a balanced corpus.

Cleaning keeps every review whose scraped text is non-empty, removes the first
machine-translation notice and cuts off the appended original.  Labelling maps
4-5 stars to ``pos``, 1-2 to ``neg`` and keeps 3 as ``'3'``.  Balancing keeps
every ``neg`` review and, within each place, the 1st, 11th, 21st ... ``pos``
review in page order - deterministic, not a random sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import (clean_text, is_placeholder, label_stars, parse_star_text,
                                    stars_from_label)
from revlens.operators.html import Field, Selector, extract_blocks, extract_page_fields
from revlens.operators.ranking import keep_every_nth
from revlens.session import work_root

# Review-page selectors: the block, then fields inside it.
REVIEW_BLOCK = Selector("class", "WMbnJf gws-localreviews__google-review")
REVIEW_FIELDS = (
    Field("star_label", (Selector("class", "Fam1ne EBe2gf"),), "attr", "aria-label"),
    Field("time_text", (Selector("class", "dehysf"),)),
    Field("full_text", (Selector("class", "review-full-text"),)),
    Field("short_text", (Selector("jscontroller", "P7L8k"),)),
)

# Every review block on a page, by its exact class value.
BLOCK_COUNT_FIELDS = (Field("blocks", (REVIEW_BLOCK,), "all_attr", "class"),)

CLEANED_EXPORT_COLUMNS = ("batch_id", "place_no", "review_seq", "stars", "label", "time_text", "text")
CORPUS_EXPORT_COLUMNS = ("batch_id", "place_no", "review_seq", "text", "label")
EXPORT_PLACE = ("batch_id", "place_no")


# ---------------------------------------------------------------- exports

def kept_export_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose comment is usable: not NULL, not '' and not a placeholder."""
    usable = (F.col("comment").isNotNull() & (F.col("comment") != "") & ~is_placeholder("comment"))
    return raw.filter(usable).distinct()


def row_key(columns: Sequence[str]) -> list[F.Column]:
    """Two seeded 64-bit hashes of a row plus its NULL pattern: a compact identity
    for removing copies that tells NULL from any value."""
    cols = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(1), *cols).alias("_k1"), F.xxhash64(F.lit(2), *cols).alias("_k2")]


def clean_exported_reviews(raw: DataFrame) -> DataFrame:
    """The unbalanced cleaned reviews of CSV batches, one row per distinct usable raw row."""
    return clean_usable_rows(kept_export_rows(raw))


def clean_usable_rows(usable: DataFrame) -> DataFrame:
    """Stars, label and cleaned text of raw rows whose comment is usable."""
    stars = parse_star_text("star")
    return usable.select(
        "batch_id", "place_no", "review_seq", stars.alias("stars"), label_stars(stars).alias("label"),
        "time_text", clean_text("comment").alias("text"))


def balance_corpus(cleaned: DataFrame, place_cols: Sequence[str] = EXPORT_PLACE, majority: str = "pos",
                   minority: Sequence[str] = ("neg",), every: int = 10,
                   columns: Sequence[str] = CORPUS_EXPORT_COLUMNS) -> DataFrame:
    """Keep all minority rows and every ``every``-th majority row per place.

    Majority rows of a place are ordered by ``review_seq``, then text, then
    ``time_text`` (NULL first) when that column exists.  The numbering is split
    by ``review_seq`` ranges, so one very large place does not land in one task.
    """
    order = [F.col("review_seq"), F.col("text")]
    if "time_text" in cleaned.columns:
        order.append(F.col("time_text").asc_nulls_first())
    kept_minority = keep_polar(cleaned, minority)
    kept_majority = keep_every_nth(cleaned.filter(F.col("label") == majority), place_cols, order,
                                   "review_seq", every)
    return kept_minority.select(*columns).unionByName(kept_majority.select(*columns))


def label_counts(corpus: DataFrame) -> DataFrame:
    """Rows per label."""
    return corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def balanced_label_counts(raw: DataFrame, every: int = 10) -> DataFrame:
    """Rows per label that :func:`balance_corpus` keeps of raw exported rows, without the rows themselves.

    Only keys, labels and row hashes are shuffled, never texts.
    """
    c = F.col("comment")
    labelled = (raw.filter(c.isNotNull() & (c != "") & ~is_placeholder(c))
                .select(*EXPORT_PLACE, label_stars(parse_star_text("star"), False).alias("label"), *row_key(raw.columns))
                .filter("label IS NOT NULL").distinct())
    kept = F.when(F.col("label") == "pos", F.ceil(F.col("n") / every)).otherwise(F.col("n"))
    return (labelled.groupBy(*EXPORT_PLACE, "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("label").agg(F.sum(kept).cast("long").alias("n")))


def review_yield(raw: DataFrame, place_info: DataFrame) -> DataFrame:
    """Per exported place: effective, empty, positive and negative reviews (distinct raw rows)."""
    # Copies are told by row hashes, so that texts are not shuffled.
    is_empty = F.col("comment").isNull() | (F.col("comment") == "")
    distinct = raw.select(*EXPORT_PLACE, "star", is_empty.alias("empty"), *row_key(raw.columns)).distinct()
    empty = F.col("empty")
    effective = ~empty
    counts = distinct.groupBy(*EXPORT_PLACE).agg(
        F.count_if(effective).alias("n_effective"),
        F.count_if(empty).alias("n_empty"),
        F.count_if(effective & F.col("star").isin("4", "5")).alias("n_pos"),
        F.count_if(effective & F.col("star").isin("1", "2")).alias("n_neg"))
    places = place_info.select(*EXPORT_PLACE).distinct()
    return (places.join(counts, list(EXPORT_PLACE), "left")
            .select(*EXPORT_PLACE, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("n_effective", "n_empty", "n_pos", "n_neg")]))


def translated_share(raw: DataFrame, marker: str) -> DataFrame:
    """Per exported place: kept reviews, those carrying the translation ``marker``, and their share."""
    kept = kept_export_rows(raw)
    return (kept.groupBy(*EXPORT_PLACE)
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(F.instr("comment", marker) > 0).alias("n_translated"))
            .withColumn("share", F.col("n_translated") / F.col("n_reviews")))


def row_occurrences(raw: DataFrame, place_info: DataFrame) -> DataFrame:
    """Each distinct raw row once, with ``_n`` (its occurrences) and ``_known`` (its place exists)."""
    places = place_info.select(*EXPORT_PLACE).distinct().withColumn("_known", F.lit(True))
    occurrences = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return occurrences.join(places, list(EXPORT_PLACE), "left")


def validate_raw_reviews(occurrences: DataFrame) -> DataFrame:
    """Every reason a raw row cannot enter the corpus as it stands, with occurrence counts.

    Takes :func:`row_occurrences`.  ``repeat`` counts the copies after the
    first; the other reasons count every occurrence of the row.  Identical rows
    give one output row per reason.
    """
    c = F.col("comment")
    reasons = [
        ("repeat", F.col("_n") > 1, F.col("_n") - 1),
        ("bad_star", parse_star_text("star").isNull(), F.col("_n")),
        ("null_comment", c.isNull(), F.col("_n")),
        ("empty_comment", c.isNotNull() & (c == ""), F.col("_n")),
        ("placeholder", c.isNotNull() & is_placeholder(c), F.col("_n")),
        ("no_place", F.col("_known").isNull(), F.col("_n")),
    ]
    entries = F.array(*[F.when(cond, F.struct(F.lit(name).alias("reason"), n.cast("long").alias("n")))
                        for name, cond, n in reasons])
    return (occurrences.select("batch_id", "place_no", "review_seq",
                               F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
            .select("batch_id", "place_no", "review_seq", "e.reason", "e.n"))


def split_valid_rows(occurrences: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) from :func:`row_occurrences`: first copies of rows with no reason
    against them, and every flagged or repeated row with its occurrence count."""
    c = F.col("comment")
    good = parse_star_text("star").isNotNull() & c.isNotNull() & (c != "") & ~is_placeholder(c) & F.col("_known").isNotNull()
    tagged = occurrences.withColumn("_good", good)
    clean = tagged.filter("_good").select(*columns)
    quarantined = (tagged.filter(~F.col("_good") | (F.col("_n") > 1))
                   .select(*columns, F.col("_n").alias("occurrences")))
    return clean, quarantined


# ---------------------------------------------------------------- stored pages

def _parsed_reviews(pages: DataFrame) -> DataFrame:
    """Every review block of every page row, copies of a snapshot included."""
    blocks = extract_blocks(pages, ["place_id", "fetched_at"], REVIEW_BLOCK, REVIEW_FIELDS, "review_seq")
    return blocks.select("place_id", "fetched_at", "review_seq", stars_from_label("star_label").alias("stars"),
                         "time_text", F.coalesce("full_text", "short_text").alias("raw_text"))


def extract_reviews(pages: DataFrame) -> DataFrame:
    """Every review block of every distinct snapshot: position, stars, time and scraped text.

    ``raw_text`` is the full-text element when present (even empty), else the
    short text, else NULL.  Copies of a snapshot are parsed, then merged, so the
    large page column is never shuffled.
    """
    return _parsed_reviews(pages).dropDuplicates(["place_id", "fetched_at", "review_seq"])


def count_blocks(pages: DataFrame) -> DataFrame:
    """(place_id, fetched_at, n_blocks): review blocks on each page row."""
    blocks = extract_page_fields(pages, ["place_id", "fetched_at"], BLOCK_COUNT_FIELDS)
    return blocks.select("place_id", "fetched_at", F.size("blocks").cast("long").alias("n_blocks"))


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """(place_id, fetched_at) of each place's newest snapshot; reads two small columns only."""
    return pages.groupBy("place_id").agg(F.max("fetched_at").alias("fetched_at"))


def latest_reviews(pages: DataFrame) -> DataFrame:
    """Review blocks of each place's newest snapshot, as :func:`extract_reviews` gives them."""
    newest = _parsed_reviews(pages).join(latest_snapshots(pages), ["place_id", "fetched_at"], "left_semi")
    return newest.dropDuplicates(["place_id", "fetched_at", "review_seq"])


def drop_empty(df: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Drop rows whose scraped text is missing or ''; text of spaces only stays."""
    return df.filter(F.coalesce(F.col(text_col), F.lit("")) != "")


def keep_polar(df: DataFrame, labels: Sequence[str] = ("pos", "neg")) -> DataFrame:
    """Only rows whose label is one of ``labels`` (three-star and unlabelled rows leave)."""
    return df.filter(F.col("label").isin(*labels))


def clean_page_reviews(blocks: DataFrame) -> DataFrame:
    """Cleaned reviews from extracted blocks: non-empty scraped text, all star values."""
    return (drop_empty(blocks)
            .select("place_id", "review_seq", "stars", label_stars("stars").alias("label"), "time_text",
                    clean_text("raw_text").alias("text"), "fetched_at"))


def page_corpus(pages: DataFrame, every: int = 10) -> DataFrame:
    """The balanced corpus of stored pages: (place_id, review_seq, text, label).

    The cleaned rows are checkpointed so that balancing, which reads them three
    times, parses each page once.
    """
    work_root(pages.sparkSession)
    cleaned = clean_page_reviews(latest_reviews(pages)).checkpoint()
    return balance_corpus(cleaned, ["place_id"], every=every,
                          columns=("place_id", "review_seq", "text", "label"))


def new_reviews_between_snapshots(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Review occurrences a snapshot adds over the place's previous snapshot.

    A review is its (stars, time_text, raw_text); snapshots are compared as
    multisets, so a review occurring k more times in the newer snapshot yields
    its first k extra occurrences there, by ``review_seq``.  ``blocks`` is
    read twice, so pass a materialised table.
    """
    from pyspark.sql import Window

    content = ["stars", "time_text", "raw_text"]
    previous = Window.partitionBy("place_id").orderBy("fetched_at")
    pairs = (snapshots.select("place_id", "fetched_at").distinct()
             .withColumn("prev_at", F.lag("fetched_at").over(previous))
             .filter(F.col("prev_at").isNotNull()))
    same_review = Window.partitionBy("place_id", "fetched_at", *content).orderBy("review_seq")
    newer = (blocks.join(pairs, ["place_id", "fetched_at"])
             .withColumn("occurrence", F.row_number().over(same_review)))
    older = (blocks.groupBy("place_id", "fetched_at", *content).agg(F.count(F.lit(1)).alias("n_before"))
             .withColumnRenamed("fetched_at", "prev_at"))
    cond = [newer["place_id"] == older["place_id"], newer["prev_at"] == older["prev_at"]]
    cond += [newer[c].eqNullSafe(older[c]) for c in content]
    joined = newer.join(older, cond, "left")
    return (joined.filter(F.col("occurrence") > F.coalesce(older["n_before"], F.lit(0)))
            .select(newer["place_id"], newer["fetched_at"], newer["review_seq"], newer["stars"],
                    newer["raw_text"]))
