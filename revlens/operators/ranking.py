"""Exact row numbers without sending a whole group, or the whole table, to one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(...))`` puts every row
of a group in one task, and an unpartitioned window puts the whole table in one.
A single place can hold a large share of all reviews, so the numbering here
splits each group into ranges of an integer column that leads the order:

1. count rows per (group, range) - a map-side combined aggregate;
2. turn the counts into offsets with a window over the small count table;
3. number rows inside each (group, range) and add the offset.

Global ranks (token ids) use a range-partitioned sort instead, numbered by
partition offsets over a checkpointed copy so both passes see the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import work_root

DEFAULT_RANGE_WIDTH = 4096


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                         range_col: str, out_col: str = "rn",
                         range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group by ``order_cols``.

    ``range_col`` must be an integer column that the order is non-decreasing in
    (normally the first order column); rows are split into ranges of
    ``range_width`` of its values, so no task holds more than one range of a
    group.  Group columns must not be NULL.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_range", F.floor(F.col(range_col) / F.lit(range_width)))
    counts = keyed.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_range",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    return (keyed.join(offsets, [*group_cols, "_range"])
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop("_range", "_offset"))


def keep_every_nth(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                   range_col: str, every: int) -> DataFrame:
    """Rows numbered 1, 1+every, 1+2*every, ... within each group."""
    numbered = number_within_groups(df, group_cols, order_cols, range_col, "_rn")
    return numbered.filter((F.col("_rn") - 1) % every == 0).drop("_rn")


def global_row_number(df: DataFrame, order_cols: Sequence[Column | str], out_col: str = "rn") -> DataFrame:
    """Add a dense 1-based ``out_col`` in ``order_cols`` order over the whole table.

    The sort is range partitioned (balanced by sampling, so no task gets the
    table).  The sorted rows are checkpointed to the shared checkpoint folder so
    the per-partition counts and the numbering read the same partitions; the
    offsets table has one row per partition, a bound that does not grow with
    the data.
    """
    work_root(df.sparkSession)
    sorted_df = (df.orderBy(*order_cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_offset") + index_in_partition + 1)
            .drop("_pid", "_mid", "_offset"))


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                       out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group by ``order_cols``.

    The rows are sorted by (group, order) with range partitioning, so a group
    holding most rows spans many partitions.  Each row's index inside its
    sorted partition, the group's first index there, and the rows the group
    has in earlier partitions (a table of one row per group and partition)
    give its position.  Group columns must not be NULL; ties in ``order_cols``
    are broken arbitrarily, so include a key for a total order.
    """
    work_root(df.sparkSession)
    group_cols = list(group_cols)
    sorted_df = (df.orderBy(*group_cols, *order_cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_idx", F.monotonically_increasing_id()
                             - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                 .checkpoint(eager=True))
    stats = sorted_df.groupBy(*group_cols, "_pid").agg(F.min("_idx").alias("_first"),
                                                       F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*group_cols, "_pid", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (sorted_df.join(offsets, [*group_cols, "_pid"])
            .withColumn(out_col, F.col("_before") + F.col("_idx") - F.col("_first") + 1)
            .drop("_pid", "_idx", "_first", "_before"))


HASH_BITS_PER_PASS = 16


def smallest_by_hash(df: DataFrame, hash_col: Column, n_take: int, out_col: str = "taken") -> DataFrame:
    """Flag exactly ``n_take`` rows with the smallest ``hash_col`` (a 64-bit hash of the row).

    The boundary is found by counting: rows per value of the top 16 bits, then,
    within the value that holds the boundary, per value of the next 16, and so
    on, so no task ranks rows and a pass returns 65,536 counts at most.  Only
    rows with the same 64 bits, which are copies, are told apart by where they
    lie.  Pass a materialised ``df``: it is read up to five times.
    """
    hashed = df.withColumn("_h", hash_col)
    if n_take <= 0:
        return hashed.withColumn(out_col, F.lit(False)).drop("_h")
    inside, need = F.lit(True), n_take
    for shift in range(64 - HASH_BITS_PER_PASS, -1, -HASH_BITS_PER_PASS):
        prefix = F.shiftright("_h", shift)
        counts = hashed.filter(inside).groupBy(prefix.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
        upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        edge = (counts.withColumn("_cum", F.sum("_n").over(upto))
                .filter(F.col("_cum") >= need).orderBy("_b").select("_b", "_cum", "_n").first())
        if edge is None:  # fewer rows than asked for
            return hashed.withColumn(out_col, F.lit(True)).drop("_h")
        need -= edge["_cum"] - edge["_n"]
        inside = prefix == edge["_b"]
        if need == edge["_n"]:
            return hashed.withColumn(out_col, prefix <= edge["_b"]).drop("_h")
    copies = hashed.filter(inside).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_i", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = copies.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))  # one row per partition
    flagged = copies.join(F.broadcast(offsets), "_pid").withColumn(out_col, F.col("_offset") + F.col("_i") < need)
    rest = hashed.filter(~inside).withColumn(out_col, F.col("_h") < edge["_b"])
    return rest.unionByName(flagged.select(*rest.columns)).drop("_h")


def hash_boundary(df: DataFrame, hash_col: Column, n_rows: int) -> int | None:
    """The smallest 64-bit hash up to which ``df`` has at least ``n_rows`` rows, or None if it has fewer.

    Rows with equal hashes stay on one side, however many they are.  They are
    counted by 16 more bits of the hash in each of four passes.
    """
    hashed = df.select(hash_col.alias("_h"))
    inside, need, edge = F.lit(True), n_rows, None
    for shift in range(64 - HASH_BITS_PER_PASS, -1, -HASH_BITS_PER_PASS):
        prefix = F.shiftright("_h", shift)
        counts = hashed.filter(inside).groupBy(prefix.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
        upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)  # 65,536 rows at most
        edge = (counts.withColumn("_cum", F.sum("_n").over(upto)).filter(F.col("_cum") >= need)
                .orderBy("_b").select("_b", "_cum", "_n").first())
        if edge is None:
            return None
        need -= edge["_cum"] - edge["_n"]
        inside = prefix == edge["_b"]
    return edge["_b"]
