"""Best-fit packing of documents into fixed-length training sequences, kept apart by source and copies.

Pieces of documents are dealt into groups of about ``group_size`` by a hash, so
every source and every group of copies spreads over all groups, and each group
is packed by itself.  Longest pieces come first.  Open bins are ordered by the
room they have left; the search starts at the smallest room that fits and goes
on to the next until a bin is found whose bitmaps of sources and of copy
groups do not hold the piece's own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import materialise, read_corpus_table

CAPACITY = 2048
GROUP_SIZE = 1000


def best_fit(lengths: list[int], sources: list[int], copies: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece; pieces come longest first, ``sources`` and ``copies`` are bitmaps."""
    open_bins: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]  # by room left, then by source bitmap
    rooms = 0  # bit r is set when a bin has r words left
    held_copies: list[int] = []
    placed = []
    for length, source, copy in zip(lengths, sources, copies):
        room, chosen, candidates = capacity, None, rooms >> length << length
        while candidates and chosen is None:
            room = (candidates & -candidates).bit_length() - 1
            candidates &= candidates - 1
            for held_sources, bins in open_bins[room].items():
                if not held_sources & source:
                    chosen = next((b for b in bins if not held_copies[b] & copy), None)
                    if chosen is not None:
                        break
        if chosen is None:
            chosen, room, held_sources = len(held_copies), capacity, 0
            held_copies.append(0)
        else:
            bins.remove(chosen)
            if not bins:
                del open_bins[room][held_sources]
            if not open_bins[room]:
                rooms &= ~(1 << room)
        placed.append((chosen, capacity - room))
        held_copies[chosen] |= copy
        if room > length:
            open_bins[room - length].setdefault(held_sources | source, []).append(chosen)
            rooms |= 1 << room - length
    return placed


def bitmaps(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; single values cannot conflict, nor can missing ones."""
    codes = pd.Series(pd.factorize(values.where(values.duplicated(keep=False)))[0])
    return [1 << code if code >= 0 else 0 for code in codes.tolist()]


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Add ``bin`` and ``bin_offset`` to the pieces of one packing group."""
    pieces = pieces.sort_values(["n_words", "doc", "start"], ascending=[False, True, True], ignore_index=True)
    placed = best_fit(pieces["n_words"].tolist(), bitmaps(pieces["source"]), bitmaps(pieces["copy_group"]), capacity)
    bins, offsets = zip(*placed)
    return pieces.assign(bin=pd.Series(bins, dtype="int64"), bin_offset=pd.Series(offsets, dtype="int32"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   capacity: int = CAPACITY, group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per piece of a document: where it lies in which training sequence.

    Columns: the id, start (first word of the piece in its document), n_words,
    bin_id, bin_offset (first word in the sequence).  A sequence holds at most
    ``capacity`` words, no two pieces of one source and no two of equal texts
    (case and white space aside).  Longer documents are cut into pieces.  NULL,
    empty and blank texts have one row with 0 words and NULL places.  A NULL
    source conflicts with none.  Repeated rows are copies and are all placed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = materialise(docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"),
        F.xxhash64(F.regexp_replace(F.lower(F.trim(text)), r"[ \t-\r]+", " ")).alias("copy_group")), "document-sizes")
    pieces = sized.select(
        "doc", "source", "copy_group", "words", F.explode(F.sequence(
            F.lit(0), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(capacity))).alias("start")).select(
        "doc", "source", "copy_group", "start", F.least(F.col("words") - F.col("start"), F.lit(capacity)).alias("n_words"))
    n_pieces = sized.agg(F.sum(F.ceil(F.col("words") / capacity))).first()[0] or 1
    n_groups = -(-n_pieces // group_size)
    grouped = pieces.filter("n_words > 0").withColumn("packing_group", F.pmod(
        F.xxhash64("doc", "start", "copy_group", "source"), F.lit(n_groups)))
    schema = (f"doc {sized.schema['doc'].dataType.simpleString()}, source string, copy_group long, start int, "
              "n_words int, packing_group long, bin long, bin_offset int")
    packed = grouped.groupBy("packing_group").applyInPandas(lambda group: pack_group(group, capacity), schema)
    columns = [F.col("doc").alias(id_col), "start", "n_words"]
    return packed.select(*columns, (F.shiftleft("packing_group", 32) + F.col("bin")).alias("bin_id"), "bin_offset").union(
        pieces.filter("n_words = 0").select(*columns, F.lit(None).cast("long"), F.lit(None).cast("int")))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document of the corpus in the training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))
