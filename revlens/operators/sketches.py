"""Bounded-memory summaries for corpora too large for an exact pass, by Spark's own sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks n items is off by less than 5 / n of all occurrences.
TRACKED_PER_ERROR = 5


def frequent_tokens(tokens: DataFrame, tokens_col: str = "tokens", support: float = 0.001,
                    error: float = 0.0001) -> DataFrame:
    """(token, n_est): every token that makes up more than ``support`` of all occurrences, with an estimate
    that is off by less than ``error`` of them; no token under ``support - error`` appears."""
    k, tracked = math.ceil(1 / (support - error)), math.ceil(TRACKED_PER_ERROR / error)
    top = tokens.select(F.explode(tokens_col).alias("token")).agg(
        F.count("token").alias("total"), F.expr(f"approx_top_k(token, {k}, {tracked})").alias("top"))
    return (top.select("total", F.explode("top").alias("t"))
            .filter(F.col("t.count") > F.lit(support - error / 2) * F.col("total"))
            .select(F.col("t.item").alias("token"), F.col("t.count").alias("n_est")))


def approx_quantile_length(lengths: DataFrame, q: float = 0.9, length_col: str = "length",
                           accuracy: int = 10_000) -> DataFrame:
    """One row: a length whose rank is within N/accuracy of the exact ``q`` rank."""
    return lengths.agg(F.percentile_approx(length_col, q, accuracy).cast("int").alias("length"))


def approx_distinct(tokens: DataFrame, token_col: str = "token", rsd: float = 0.01) -> DataFrame:
    """One row: the approximate number of distinct tokens (HyperLogLog++, relative error ``rsd``)."""
    return tokens.agg(F.approx_count_distinct(token_col, rsd).cast("long").alias("n_tokens"))
