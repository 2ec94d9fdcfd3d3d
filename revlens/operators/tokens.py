"""Tokens, length profiles, dictionaries and fixed-length id sequences.

A text is split into tokens that rejoin to it exactly (one per Han character,
one per run of Latin letters and digits, one per any other code point).  From
the tokens come the length profile used to choose a padding length, the
vocabulary (dense ids from 1 in binary token order, 0 kept for padding), the
label dictionary, and the padded id sequences a sequence model trains on.

Encoding looks each distinct token array up once.  In place, it looks single characters up where they stand: Unicode bounds their
number, so every task gets them as one small table.  Longer tokens, of which there
may be any number, are exploded with their positions and a compact id of their
row's list, looked up by an equi-join on the token, and gathered back per list.  A
gather group is one review's tokens, never a place or the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import content_tokens, tokenize
from revlens.operators.ranking import global_row_number

# The 90 percent padding length: smallest length whose running share, rounded
# half-up to two decimals, reaches 0.90, i.e. 200 * cum_n >= 179 * total.
Q90_NUMERATOR = 179
Q90_DENOMINATOR = 200


def with_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add the lossless token array of ``text_col`` and its ``length``."""
    return (df.withColumn(out_col, tokenize(text_col))
            .withColumn("length", F.size(out_col).cast("int")))


# ---------------------------------------------------------------- length profile

def length_histogram(lengths: DataFrame, length_col: str = "length") -> DataFrame:
    """(length, n): rows per observed length.  A partial aggregate, so only one
    row per length and task crosses the shuffle."""
    return (lengths.groupBy(F.col(length_col).cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("n")))


def length_profile(histogram: DataFrame) -> DataFrame:
    """(length, n, cum_n, cdf, q90) from a histogram.

    The histogram has one row per distinct length, a size bounded by the
    longest text and not by the number of rows, so the running sum is a
    window over that small table.
    """
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    running = (histogram.withColumn("cum_n", F.sum("n").over(upto).cast("long"))
               .withColumn("_total", F.sum("n").over(everything)))
    reaches = F.col("cum_n") * Q90_DENOMINATOR >= F.col("_total") * Q90_NUMERATOR
    return (running.withColumn("cdf", F.col("cum_n") / F.col("_total"))
            .withColumn("q90", F.min(F.when(reaches, F.col("length"))).over(everything).cast("int"))
            .select("length", "n", "cum_n", "cdf", "q90"))


def length_quantile(profile: DataFrame) -> DataFrame:
    """One row: the padding length of a :func:`length_profile`."""
    return profile.agg(F.min("q90").cast("int").alias("length"))


# ---------------------------------------------------------------- dictionaries

def build_vocabulary(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(token, token_id): every distinct token, ids 1..V in binary (UTF-8 byte) order.

    Distinct tokens are found with a partial aggregate; the ids come from a
    range-partitioned sort, so no task holds the whole vocabulary.
    """
    distinct = tokens.select(F.explode(tokens_col).alias("token")).distinct()
    ranked = global_row_number(distinct, [F.col("token")], "token_id")
    return ranked.select("token", F.col("token_id").cast("int").alias("token_id"))


def label_dictionary(corpus: DataFrame, order_cols: Sequence[str], label_col: str = "label") -> DataFrame:
    """(label, label_id): distinct labels numbered from 0 by first appearance in ``order_cols``."""
    first = corpus.groupBy(label_col).agg(F.min(F.struct(*order_cols)).alias("_first"))
    # One row per distinct label: a handful, so an unpartitioned window is cheap.
    numbered = first.withColumn("label_id", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    return numbered.select(F.col(label_col).alias("label"), "label_id")


def encode_labels(df: DataFrame, label_dict: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id`` from the label dictionary.  It has one row per class, so it is broadcast."""
    ids = label_dict.select(F.col("label").alias(label_col), "label_id")
    return df.join(F.broadcast(ids), label_col)


def decode_labels(df: DataFrame, label_dict: DataFrame, id_col: str = "label_id",
                  out_col: str = "label") -> DataFrame:
    """Add ``out_col``, the label of ``id_col``; unknown ids give NULL."""
    names = label_dict.select(F.col("label_id").alias(id_col), F.col("label").alias(out_col))
    return df.join(F.broadcast(names), id_col, "left")


# ---------------------------------------------------------------- encoding

def _array_id(array_col: str) -> Column:
    """A 128-bit identity of an array value: two independently seeded 64-bit hashes.
    Only this id travels with exploded elements, so a long array is never copied
    once per element."""
    c = F.col(array_col)
    return F.struct(F.xxhash64(F.lit(1), c).alias("h1"), F.xxhash64(F.lit(2), c).alias("h2"))


def _lookup_in_order(df: DataFrame, array_col: str, key: str, value: str, lookup: DataFrame,
                     out_col: str) -> DataFrame:
    """Replace each element of ``array_col`` by ``lookup[value]`` where ``lookup[key]``
    equals it, keeping order and repeats; elements without a match are dropped.

    Each distinct array is looked up once: its elements are exploded with only
    the array's id and their position, looked up, and gathered per id.  Every
    input row then joins its array's result by id, so a value repeated in very
    many rows is a skewed join key that adaptive execution splits, not one task
    re-creating all its copies.  Empty and NULL arrays give [].
    """
    element_type = lookup.schema[value].dataType.simpleString()
    empty = F.array().cast(f"array<{element_type}>")
    rows = df.withColumn("_id", _array_id(array_col))
    arrays = rows.filter(F.size(array_col) > 0).groupBy("_id").agg(F.first(array_col).alias("_arr"))
    exploded = arrays.select("_id", F.posexplode("_arr").alias("_pos", key))
    found = exploded.join(lookup.select(key, value), key)
    gathered = (found.groupBy("_id")
                .agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.col(value).alias("v")))).alias("_hits"))
                .select("_id", F.transform("_hits", lambda s: s["v"]).alias(out_col)))
    return (rows.join(gathered, "_id", "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), empty)).drop("_id"))


def _lookup_characters(array_col: str, key: str, value: str, lookup: DataFrame) -> Column:
    """An array like ``array_col`` with the values of its single characters, and NULL for all other elements."""
    characters = lookup.filter(F.char_length("token") == 1).select(key, value).toArrow().combine_chunks()
    keys, values = characters[key].combine_chunks(), characters[value].combine_chunks()

    @F.arrow_udf(f"array<{lookup.schema[value].dataType.simpleString()}>")
    def find(arrays: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(arrays.offsets, values.take(pc.index_in(arrays.values, value_set=keys)))

    return find(array_col)


def _lookup_in_place(df: DataFrame, array_col: str, key: str, value: str, lookup: DataFrame,
                     out_col: str) -> DataFrame:
    """What :func:`_lookup_in_order` gives, with less to shuffle but a pass through Python.

    Only elements that are no known single characters leave their row.  Each
    distinct list of them is looked up once: it is exploded with only its id and
    the positions, looked up, and gathered per id.  Every input row then joins its
    list's result by id, so a value repeated in very many rows is a skewed join key
    that adaptive execution splits, not one task re-creating all its copies.  Rows
    without such elements are spread by their whole array.  Empty and NULL arrays give [].
    """
    hit = f"struct<_pos:int,v:{lookup.schema[value].dataType.simpleString()}>"
    none = F.array().cast(f"array<{hit}>")
    rows = df.withColumn("_known", _lookup_characters(array_col, key, value, lookup))
    rest = F.filter(F.transform(array_col, lambda item, i: F.when(
        F.get("_known", i).isNull(), F.struct(i.alias("_pos"), item.alias(key)))), lambda one: one.isNotNull())
    rows = rows.withColumn("_rest", rest)
    rows = rows.withColumn("_id", F.when(F.size("_rest") > 0, _array_id("_rest")).otherwise(_array_id(array_col)))
    lists = rows.filter(F.size("_rest") > 0).groupBy("_id").agg(F.first("_rest").alias("_rest"))
    found = lists.select("_id", F.inline("_rest")).join(lookup.select(key, value), key)
    gathered = found.groupBy("_id").agg(F.collect_list(F.struct("_pos", F.col(value).alias("v")).cast(hit)).alias("_hits"))
    known = F.filter(F.transform("_known", lambda v, i: F.struct(i.alias("_pos"), v.alias("v")).cast(hit)), lambda one: one["v"].isNotNull())
    hits = F.array_sort(F.concat(F.coalesce(known, none), F.coalesce("_hits", none)))
    return (rows.join(gathered, "_id", "left")
            .withColumn(out_col, F.transform(hits, lambda one: one["v"])).drop("_id", "_known", "_rest", "_hits"))


def encode_tokens(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens", out_col: str = "token_ids",
                  in_place: bool = False) -> DataFrame:
    """Add ``out_col``: ids of the known tokens in order, repeats kept; unknown tokens
    (every repeat) are dropped, and a row with none known gets [].  Row copies are
    kept.  ``vocab`` is (token, token_id).  ``in_place`` looks single characters up by Python
    workers instead of shuffling them."""
    lookup = _lookup_in_place if in_place else _lookup_in_order
    return lookup(df, tokens_col, "token", "token_id", vocab, out_col)


def decode_ids(df: DataFrame, vocab: DataFrame, ids_col: str = "token_ids", out_col: str = "text_out") -> DataFrame:
    """Add ``out_col``: the tokens of the non-zero ids in order, joined with no separator."""
    columns = list(df.columns)
    nonzero = df.withColumn("_nz", F.filter(ids_col, lambda i: i != 0))
    looked = _lookup_in_order(nonzero, "_nz", "token_id", "token", vocab, "_toks")
    return looked.select(*columns, F.array_join("_toks", "").alias(out_col))


def token_counts(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(token, n, n_rows): occurrences of each token, and rows holding it (row copies counted).

    Each row's tokens are sorted, so the first of equal ones is known by its
    neighbour, and a single aggregation by token yields both numbers.
    """
    tokens = df.select(F.array_sort(tokens_col).alias("_t"))
    marked = F.transform("_t", lambda token, i: F.struct(
        token.alias("token"), ((i == 0) | (F.get("_t", i - 1) != token)).alias("first")))
    return (tokens.select(F.explode(marked).alias("_m")).groupBy("_m.token")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("_m.first").alias("n_rows")))


def out_of_vocabulary(tokens: DataFrame, vocab: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(token, n, n_rows): tokens the vocabulary lacks, with occurrences and rows holding them."""
    counts = token_counts(tokens, tokens_col)
    return counts.join(vocab.select("token"), "token", "left_anti")


def last_items(array: Column | str, n: int) -> Column:
    """The last ``n`` items of an array, all of a shorter one."""
    a = F.col(array) if isinstance(array, str) else array
    return F.slice(a, F.greatest(F.size(a) - n + 1, F.lit(1)), n)


def pad_sequence(ids: Column | str, maxlen: int) -> Column:
    """Exactly ``maxlen`` ids: the last ``maxlen`` when longer, right-padded with 0 when shorter."""
    a = F.col(ids) if isinstance(ids, str) else ids
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(maxlen) - F.size(a), F.lit(0)))
    return F.concat(last_items(a, maxlen), pad)


def one_hot(label_id: Column | str, width: int) -> Column:
    """Indicator array of ``width`` ints with 1 at ``label_id``."""
    i = F.col(label_id) if isinstance(label_id, str) else label_id
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: (k == i).cast("int"))


# ---------------------------------------------------------------- keywords

def tfidf_top(tokens: DataFrame, n_docs: int, k: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """(rank, token, tf, df, score) of the ``k`` highest ``tf * ln(N / df)`` content tokens,
    ties by token.  The top ``k`` is a distributed take-ordered."""
    docs = tokens.select(content_tokens(F.col(tokens_col)).alias("_t"))
    scored = (token_counts(docs, "_t").select("token", F.col("n").alias("tf"), F.col("n_rows").alias("df"))
              .withColumn("score", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))))
    order = [F.col("score").desc(), F.col("token")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "token", "tf", "df", "score")
