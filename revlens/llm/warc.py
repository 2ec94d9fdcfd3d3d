"""WARC archives: a writer with revisit records and a salvage reader.

The reader checks each record's compression checksum, version line, length and
block digest.  After a failed check it searches for the next gzip member or
version line that starts a valid record, goes on from there, and reports the
bytes in between as a gap.  It searches the content of a gzip member in the same
way, also what could be decompressed of a damaged one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import materialise, read_corpus_table
from revlens.session import fresh_dir

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_FILE_BYTES = 64_000_000
CHUNK = 65_536


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, uncompressed.  A revisit holds the HTTP header, with the payload's length, but not the payload."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Date", date),
              ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id)),
              ("WARC-Payload-Digest", "sha1:" + base32_sha1(payload)), ("WARC-Block-Digest", "sha1:" + base32_sha1(block)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$&'()*+,/:;=?@[]~")))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class Source:
    """A file read in chunks, of which only the bytes still needed are held."""

    def __init__(self, stream):
        self.stream, self.held, self.start, self.ended = stream, bytearray(), 0, False

    def get(self, offset: int, size: int) -> bytes:
        """Up to ``size`` bytes at ``offset``, which is not before the last :meth:`drop`."""
        while not self.ended and len(self.held) < offset - self.start + size:
            more = self.stream.read(max(1 << 20, size))
            self.ended = not more
            self.held += more
        return bytes(memoryview(self.held)[offset - self.start:offset - self.start + size])

    def drop(self, offset: int) -> None:
        """Forget what lies before ``offset``, once it is worth the copying."""
        if offset - self.start > 4 << 20:
            del self.held[:offset - self.start]
            self.start = offset


def parse_record(data: bytes, start: int = 0) -> tuple[dict, bytes, int]:
    """(header fields in lower case, block, end) of the record at ``start``; raises ValueError if a check fails."""
    if not VERSION.match(data, start):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise ValueError("header has no end")
    fields = {}
    for line in data[start:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        name = name.strip().lower().decode("latin-1")
        if name in fields and name != "warc-concurrent-to":
            raise ValueError("header runs into another")
        fields[name] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end at its length")
    block = data[head + 4:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base32_sha1(block):
        raise ValueError("block digest differs")
    return fields, block, end + 4


def read_member(source: Source, offset: int) -> tuple[bytes, int, str | None]:
    """(content, end offset, problem) of the gzip member at ``offset``; a damaged one has the content before the damage."""
    inflate, at, content = zlib.decompressobj(31), offset, []
    while not inflate.eof:
        chunk = source.get(at, CHUNK)
        if not chunk:
            return b"".join(content), at, "member is cut short"
        before = inflate.copy()
        try:
            content.append(inflate.decompress(chunk))
        except zlib.error as error:
            with suppress(zlib.error):  # byte by byte, up to the damage
                for i in range(len(chunk)):
                    content.append(before.decompress(chunk[i:i + 1]))
            return b"".join(content), at, f"damaged member: {error}"
        at += len(chunk)
    return b"".join(content), at - len(inflate.unused_data), None


def split_content(content: bytes, intact: bool) -> Iterator[tuple[int, dict | None, bytes, str | None]]:
    """(end, fields, block, problem) of the records and gaps that make up a member's content.

    If the member is not intact, a record counts only with a block digest that
    proves it.
    """
    at, problem = 0, None
    while at < len(content):
        try:
            fields, block, end = parse_record(content, at)
            if not intact and not fields.get("warc-block-digest", "").startswith("sha1:"):
                raise ValueError("no digest proves this record of a damaged member")
        except ValueError as error:
            problem = problem or str(error)
            following = VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if problem:
            yield at, None, b"", problem
            problem = None
        yield end, fields, block, None
        at = end
    if problem:
        yield at, None, b"", problem


def compressed_ends(source: Source, offset: int, ends: list[int]) -> Iterator[int]:
    """Where in the file the member at ``offset`` has given its first ``end`` bytes of content, for each of ``ends``."""
    inflate, at, done = zlib.decompressobj(31), offset, 0
    for end in ends:
        size = CHUNK
        while done < end:
            chunk, before = source.get(at, size), inflate.copy()
            try:
                done += len(inflate.decompress(chunk, end - done))
                at += len(chunk) - len(inflate.unconsumed_tail)
            except zlib.error:  # the damage follows in this chunk
                inflate, size = before, size // 2
        yield at


def read_plain(source: Source, offset: int) -> tuple[dict, bytes, int]:
    """:func:`parse_record` on an uncompressed archive; reads on until the whole record is held."""
    size = CHUNK
    while True:
        data = source.get(offset, size)
        try:
            fields, block, end = parse_record(data)
            return fields, block, offset + end
        except ValueError as error:
            head = data.find(b"\r\n\r\n")
            length = re.search(rb"(?i)\r\ncontent-length: *(\d{1,18})\r\n", data[:head + 2]) if head > 0 else None
            needed = head + 8 + int(length[1]) if length else size
            if needed <= len(data) or len(data) < size or not length:
                raise error
            size = needed


def salvage(stream) -> Iterator[tuple[int, int, dict | None, bytes, str | None]]:
    """(offset, length, fields, block, problem) of every record in file order.

    A gap has no fields and names the check that failed where it begins.  Of
    several records in one gzip member, each has the compressed bytes that hold it.
    """
    source, offset, gap, problem = Source(stream), 0, None, None
    while True:
        source.drop(offset)
        start = source.get(offset, 16)
        if not start:
            break
        parts, end, damage = [], offset, None
        if start.startswith(MEMBER):
            content, end, damage = read_member(source, offset)
            parts = list(split_content(content, damage is None))
            while damage and parts and parts[-1][1] is None:  # belongs to the gap that begins at the damage
                parts.pop()
            if damage and len(parts) == 1 and parts[0][0] == len(content):  # a single record needs its member's checksum
                parts = []
            known = [] if damage or not parts else [end]
            ends = [*compressed_ends(source, offset, [part[0] for part in parts[:len(parts) - len(known)]]), *known]
            parts = [(at, *part[1:]) for at, part in zip(ends, parts)]
            end = parts[-1][0] if parts else offset if damage else end
        elif VERSION.match(start):
            try:
                fields, block, end = read_plain(source, offset)
                parts = [(end, fields, block, None)]
            except ValueError as error:
                damage = str(error)
        else:
            damage = "no record starts here"
        for at, fields, block, failed in parts:
            if fields is None:
                if gap is None:
                    gap, problem = offset, failed
            else:
                if gap is not None and gap < offset:
                    yield gap, offset - gap, None, b"", problem
                gap = None
                yield offset, at - offset, fields, block, None
            offset = at
        if damage:
            if gap is None:
                gap, problem = offset, damage
            offset = next_start(source, end if parts else offset + 1)
        else:
            offset = end
    if gap is not None and gap < offset:
        yield gap, offset - gap, None, b"", problem


def next_start(source: Source, offset: int) -> int:
    """Where the next gzip member or version line may start, at ``offset`` or later; the end of the file if nowhere."""
    while data := source.get(offset, CHUNK):
        found = [at for at in (data.find(MEMBER), data.find(b"WARC/1.")) if at >= 0]
        if found:
            return offset + min(found)
        if len(data) < CHUNK:
            return offset + len(data)
        offset += len(data) - 8
        source.drop(offset)
    return offset


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive pages as gzipped WARC files in a new folder; returns (file, n_records), the list of complete files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` that with
    the smallest id is written in full and the others refer to it.  NULL html
    counts as empty.  A page without an id is always written in full.  A task
    that is repeated writes under a new name, so read the files listed here,
    not the folder.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    keyed = pages.filter(F.col(id_col).isNotNull() & (F.octet_length(html) >= min_revisit_bytes)).select(
        F.col(id_col).alias("page"), F.sha1(html.cast("binary")).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = keyed.join(first, "digest").filter("page <> refers_to").select("page", "refers_to").distinct()
    records = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("html")).join(
        revisits, "page", "left").select("page", "url", "html", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, size, n, name = None, 0, 0, ""
        for batch in batches:
            for page, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size, n = system.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = deflate.compress(make_record(page, url, text.encode(), refers_to, date)) + deflate.flush()
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= MAX_FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "n_records": [n]})

    return materialise(records.mapInArrow(written, "file string, n_records long"), "warc-files")


def http_payload(block: bytes) -> tuple[int, bytes]:
    """(stated or else actual length, payload) of an HTTP response block."""
    head, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
    return int(stated[1]) if stated else len(payload), payload


def read_archives(files: DataFrame, file_col: str = "file", with_payload: bool = True) -> DataFrame:
    """Every record of the archives named in ``files``, and a row for each gap of unreadable bytes.

    Columns: file, offset, n_bytes, record_type, record_id, target_uri,
    payload_bytes (of the full payload), payload_digest (base32 SHA-1 of the
    full payload), refers_to, payload if asked for, and problem, which is set
    only for gaps.  An empty file has no rows.
    """
    n_files = files.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(file)
                rows, size = [], 0
                with system.open_input_file(path) as stream:
                    for offset, length, fields, block, problem in salvage(stream):
                        row = {"file": file, "offset": offset, "n_bytes": length, "problem": problem}
                        if fields is not None:
                            stated, payload = http_payload(block)
                            revisit = fields.get("warc-type") == "revisit"
                            row |= {
                                "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                                "target_uri": unquote(uri) if (uri := fields.get("warc-target-uri")) is not None else None,
                                "payload_bytes": stated if revisit else len(payload),
                                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
                                if revisit else base32_sha1(payload),
                                "refers_to": fields.get("warc-refers-to")}
                            if with_payload:
                                row["payload"] = payload
                                size += len(payload)
                        rows.append(row)
                        if len(rows) >= 5000 or size > 16_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("n_bytes", pa.int64()),
                        ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        *[("payload", pa.binary())] * with_payload, ("problem", pa.string())])
    return files.select(file_col).repartition(max(n_files, 1)).mapInArrow(read, (
        "file string, offset long, n_bytes long, record_type string, record_id string, target_uri string, "
        "payload_bytes long, payload_digest string, refers_to string" + ", payload binary" * with_payload
        + ", problem string"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list each page's record."""
    files = write_archives(read_corpus_table(spark, data_dir, "pages"), fresh_dir(spark, "warc"))
    return read_archives(files, with_payload=False).filter(F.col("problem").isNull()).select(
        F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("refers_to"))
