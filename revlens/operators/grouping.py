"""Groups of similar rows by k-means, a pass over the rows for each step.

Only one mean per group reaches Spark's driver.  Starting points are drawn with a
seed and in proportion to the squared distance from those already drawn, by
hashes of the rows' keys, so equal input gives equal groups however it is
partitioned (but for rounding in sums).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 300
# Steps end when at most this share of the rows would still change their group.
SETTLED_SHARE = 0.001


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The distance of each centre (by rows) from each point."""
    return np.stack([np.sqrt(((points - centre) ** 2).sum(axis=1)) for centre in centres])


def nearest(profile: str, centres: np.ndarray) -> Column:
    """(centre, distance): the position of the nearest centre and how far it is."""
    @F.pandas_udf("centre int, distance double")
    def find(profiles: pd.Series) -> pd.DataFrame:
        found = distances(np.array(profiles.to_list(), float).reshape(len(profiles), centres.shape[1]), centres)
        return pd.DataFrame({"centre": found.argmin(axis=0), "distance": found.min(axis=0)})

    return find(profile)


def group_sums(rows: DataFrame, profile: str, centres: np.ndarray, before: np.ndarray | None) -> np.ndarray:
    """Per centre, over the rows nearest to it: the sum of their profiles, their number, and how many were nearest to another one ``before``.

    Each task adds up its own rows, so a few numbers per task are shuffled.
    """
    shape = len(centres), centres.shape[1] + 2

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), centres.shape[1])
            own = distances(points, centres).argmin(axis=0)
            moved = np.ones(len(own)) if before is None else own != distances(points, before).argmin(axis=0)
            for i in np.unique(own):
                sums[i] += *points[own == i].sum(axis=0), np.count_nonzero(own == i), moved[own == i].sum()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums.ravel()[used])], ["place", "value"])

    total = rows.select(F.col(profile).cast("array<double>")).mapInArrow(summed, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow()
    sums = np.zeros(shape)
    sums.ravel()[total["place"].to_numpy()] = total["value"].to_numpy()
    return sums


def distance_to_own(profile: str, centre: Column, centres: np.ndarray) -> Column:
    """The distance from a profile to the centre at the given position."""
    @F.pandas_udf("double")
    def measure(profiles: pd.Series, own: pd.Series) -> pd.Series:
        points = np.array(profiles.to_list(), float).reshape(len(profiles), centres.shape[1])
        return pd.Series(np.sqrt(((points - centres[own.to_numpy()]) ** 2).sum(axis=1)))

    return measure(profile, centre)


def starting_centres(rows: DataFrame, keys: Sequence[str], profile: str, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` different profiles, fewer if no more exist."""
    chosen: list[list[float]] = []
    for draw in range(k):
        uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), *keys), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
        distance = nearest(profile, np.array(chosen))["distance"] if chosen else F.lit(1.0)
        # The greatest log(u) / weight belongs to each row with a chance in proportion to its weight.
        row = (rows.select(profile, uniform.alias("u"), distance.alias("d")).filter("d > 0")
               .agg(F.max_by(profile, F.struct(F.log("u") / (F.col("d") * F.col("d")), profile))).first())
        if row[0] is None:
            break
        chosen.append(row[0])
    return np.array(chosen, float)


def group_by_profile(rows: DataFrame, keys: Sequence[str], profile: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``group`` (from 1) and ``distance`` from the row's profile to the mean profile of its group.

    ``profile`` is an array of numbers, equally long in all rows.  No group is
    empty if ``k`` profiles differ.  Pass materialised ``rows``: each step reads them.
    """
    before = starting_centres(rows, keys, profile, k, seed)
    if not len(before):
        return rows.select("*", F.lit(None).cast("int").alias("group"), F.lit(None).cast("double").alias("distance"))
    n, centres = rows.count(), None
    for _ in range(MAX_STEPS):
        # ``centres`` are the means of the groups around ``before``; a row moves if another one is nearer now.
        found = group_sums(rows, profile, before if centres is None else centres, None if centres is None else before)
        if centres is not None:
            if found[:, -1].sum() <= SETTLED_SHARE * n and not len(refilled):
                break
            before = centres
        filled = found[:, -2] > 0
        centres = np.where(filled[:, None], found[:, :-2] / np.maximum(found[:, -2:-1], 1), before)
        refilled = np.flatnonzero(~filled)
        for empty in refilled:  # a group that lost all its rows goes on from the row worst served
            farthest = rows.select(profile, nearest(profile, centres)["distance"].alias("d"))
            centres[empty] = farthest.agg(F.max_by(profile, F.struct("d", profile))).first()[0]
    grouped = rows.withColumn("_own", nearest(profile, before)["centre"])
    return grouped.withColumn("distance", distance_to_own(profile, F.col("_own"), centres)).withColumn(
        "group", F.col("_own") + 1).drop("_own")
