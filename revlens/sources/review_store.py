"""A stored reviews table keyed by (place_id, review_seq) that snapshots merge into.

Each place holds the reviews of its newest snapshot.  The table only grows: a
merge appends the rows of those incoming snapshots that are newer than the
stored one of their place, under ``rows/commit=<c>``, and then lists these
snapshots under ``versions/commit=<c>``.  Readers take, per place, the rows of
the newest listed snapshot.  So a merge costs what it brings, an older
snapshot arriving late changes nothing, merging a batch again writes nothing,
and a merge that stops before its snapshots are listed leaves the table as it
was.  Rows of replaced snapshots stay on disk; removing them is left to the
storage's retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import work_root

ROW_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()), T.StructField("review_seq", T.IntegerType()),
    T.StructField("stars", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("time_text", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])
VERSION_SCHEMA = T.StructType([T.StructField("place_id", T.LongType()),
                               T.StructField("fetched_at", T.TimestampNTZType())])


class SnapshotTable:
    """Reviews per place from the newest snapshot merged so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored(self, kind: str, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("commit", T.StringType())])
        try:
            return self.spark.read.schema(full).parquet(f"{self.path}/{kind}")
        except AnalysisException:  # nothing merged yet
            return self.spark.createDataFrame([], full)

    def _newest(self) -> DataFrame:
        return (self._stored("versions", VERSION_SCHEMA).groupBy("place_id")
                .agg(F.max(F.struct("fetched_at", "commit")).alias("newest")).select("place_id", "newest.*"))

    def versions(self) -> DataFrame:
        """(place_id, fetched_at) of the snapshot each stored place comes from."""
        return self._newest().drop("commit")

    def read(self) -> DataFrame:
        """The current rows."""
        return (self._stored("rows", ROW_SCHEMA)
                .join(self._newest(), ["place_id", "fetched_at", "commit"], "left_semi")
                .select(*ROW_SCHEMA.fieldNames()))

    def newer(self, snapshots: DataFrame) -> DataFrame:
        """The newest of ``snapshots`` (place_id, fetched_at, ...) per place, where it is newer than the stored one."""
        incoming = snapshots.groupBy("place_id").agg(F.max("fetched_at").alias("fetched_at"))
        stored = self.versions().withColumnRenamed("fetched_at", "stored_at")
        return (incoming.join(stored, "place_id", "left")
                .filter(F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at"))).drop("stored_at"))

    def merge(self, rows: DataFrame, snapshots: DataFrame) -> None:
        """Merge cleaned review ``rows``, each review once, of the snapshots listed in ``snapshots``.

        ``snapshots`` (place_id, fetched_at) names every incoming snapshot, also
        those without rows, so that a newer empty snapshot clears its place.
        """
        work_root(self.spark)
        winners = self.newer(snapshots).checkpoint()
        if winners.isEmpty():
            return
        commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (rows.select(*ROW_SCHEMA.fieldNames()).join(winners, ["place_id", "fetched_at"], "left_semi")
         .write.parquet(f"{self.path}/rows/commit={commit}"))
        winners.write.parquet(f"{self.path}/versions/commit={commit}")
