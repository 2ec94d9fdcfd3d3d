"""Selector-driven field extraction from stored HTML pages.

Spark's ``xpath`` functions need well-formed XML, and crawled pages are not
(unclosed ``<p>``, ``</p>`` inside scripts, void tags).  This module scans
pages with the standard library's ``html.parser`` inside ``mapInArrow``: one
page in, one row (or one row per repeated block) out.  Only the requested
fields are kept, so what leaves the Python worker is far smaller than the page.

Tree rules follow the common lenient HTML tree builders: an end tag closes the
nearest open element of that name and everything opened inside it; an end tag
with no open element of its name is ignored; void elements hold no content;
elements still open at the end of the page close there.  Text is all descendant
character data with entities decoded, script and style content excluded.

Blocks do not nest: a block element, or a variant of it with an extra class,
that starts while a block is open closes the open one first, as a new list
item closes the previous one, so a block whose end tag was lost does not
swallow the elements after it.  A variant closes the block but is not one.

Selectors match one attribute's whole value, so ``class="a b"`` does not match
a selector for class ``a``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT_TAGS = frozenset(("script", "style"))

# A page is decoded and parsed so many bytes at a time.
PIECE_BYTES = 1 << 18
# What was found on so many characters of pages leaves a worker together.
SCANNED_CHARACTERS = 4_000_000
_ARROW_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "array<string>": pa.list_(pa.string())}


@dataclass(frozen=True)
class Selector:
    """Elements whose attribute ``attr`` equals ``value`` (and tag, when given).

    With ``value=None`` any element carrying the attribute matches.
    """
    attr: str
    value: str | None
    tag: str | None = None

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and self.tag != tag:
            return False
        if self.value is None:
            return self.attr in attrs
        return attrs.get(self.attr) == self.value

    def matches_family(self, tag: str, attrs: dict[str, str]) -> bool:
        """The element matches, or is a variant of it: for a class selector, an element
        carrying all of its classes and more (``class="a b extra"`` for ``a b``)."""
        if self.matches(tag, attrs):
            return True
        if self.attr != "class" or self.value is None or (self.tag is not None and self.tag != tag):
            return False
        return set(self.value.split()) <= set(attrs.get("class", "").split())


@dataclass(frozen=True)
class Field:
    """One output column.

    ``alternatives`` are tried in order; the first that matches any element in
    scope wins, and of its matches the first in page order.  ``kind`` is
    ``text`` (descendant text), ``attr`` (value of attribute ``attr_name``),
    ``exists`` (boolean), ``all_text`` or ``all_attr`` (every match, in order).
    """
    name: str
    alternatives: tuple[Selector, ...]
    kind: str = "text"
    attr_name: str | None = None

    def spark_type(self) -> T.DataType:
        if self.kind == "exists":
            return T.BooleanType()
        if self.kind.startswith("all_"):
            return T.ArrayType(T.StringType())
        return T.StringType()


@dataclass
class _Scope:
    fields: Sequence[Field]
    first: dict = field(default_factory=dict)      # (field idx, alt idx) -> value
    every: dict = field(default_factory=dict)      # field idx -> list of values

    def result(self) -> dict:
        row = {}
        for i, f in enumerate(self.fields):
            if f.kind == "exists":
                row[f.name] = any((i, a) in self.first for a in range(len(f.alternatives)))
            elif f.kind.startswith("all_"):
                row[f.name] = list(self.every.get(i, []))
            else:
                row[f.name] = next((self.first[(i, a)] for a in range(len(f.alternatives))
                                    if (i, a) in self.first), None)
        return row


class _Scanner(HTMLParser):
    def __init__(self, fields: Sequence[Field], block: Selector | None):
        super().__init__(convert_charrefs=True)
        self.fields = fields
        self.block = block
        self.stack: list[list] = []        # [tag, captures, opens_block]
        self.open_captures: list[list] = []
        self.page = _Scope(fields)
        self.scope: _Scope | None = None if block else self.page
        self.found: list[dict] = []        # blocks whose end was read; without a block, the whole page
        self.raw_depth = 0

    def _match(self, tag: str, attrs: dict[str, str]) -> list:
        scope = self.scope
        captures = []
        if scope is None:
            return captures
        for i, f in enumerate(self.fields):
            for a, sel in enumerate(f.alternatives):
                if not sel.matches(tag, attrs):
                    continue
                if f.kind in ("attr", "all_attr"):
                    value = attrs.get(f.attr_name or "", "") or ""
                    if f.kind == "attr":
                        scope.first.setdefault((i, a), value)
                    else:
                        scope.every.setdefault(i, []).append(value)
                elif f.kind == "exists":
                    scope.first.setdefault((i, a), True)
                elif f.kind == "all_text" or (i, a) not in scope.first:
                    buf: list[str] = []
                    if f.kind == "text":
                        scope.first[(i, a)] = None   # reserve: later matches lose
                    captures.append((scope, i, a, f.kind, buf))
        return captures

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        opens_block = False
        if self.block is not None and self.block.matches_family(tag, attrs):
            if self.scope is not None:
                self._close_open_block()
            if self.block.matches(tag, attrs):
                self.scope = _Scope(self.fields)
                opens_block = True
        captures = self._match(tag, attrs)
        if tag in VOID_TAGS and not opens_block:
            for cap in captures:
                self._store(cap, "")
            return
        self.stack.append([tag, captures, opens_block])
        self.open_captures.extend(cap[4] for cap in captures)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                break
        else:
            return
        while len(self.stack) > depth:
            self._pop()

    def _pop(self):
        tag, captures, opens_block = self.stack.pop()
        if tag in RAW_TEXT_TAGS:
            self.raw_depth -= 1
        for cap in captures:
            self._discard(cap[4])
            self._store(cap, "".join(cap[4]))
        if opens_block:
            self.found.append(self.scope.result())
            self.scope = None

    def _close_open_block(self):
        while self.stack:
            opened_block = self.stack[-1][2]
            self._pop()
            if opened_block:
                return

    def _discard(self, buf):
        for k in range(len(self.open_captures) - 1, -1, -1):
            if self.open_captures[k] is buf:
                del self.open_captures[k]
                return

    @staticmethod
    def _store(cap, text):
        scope, i, a, kind, _ = cap
        if kind == "all_text":
            scope.every.setdefault(i, []).append(text)
        else:
            scope.first[(i, a)] = text

    def handle_data(self, data):
        if self.raw_depth:
            return
        for buf in self.open_captures:
            buf.append(data)

    def finish(self):
        self.close()
        while self.stack:
            self._pop()
        if self.block is None:
            self.found.append(self.page.result())


def page_pieces(html: pa.Scalar) -> Iterator[str]:
    """The text of a stored page in pieces that end before a '<', so that no run of text is cut."""
    data, rest = memoryview(html.as_buffer() or b""), b""
    for start in range(0, len(data), PIECE_BYTES):
        rest += data[start:start + PIECE_BYTES]
        cut = rest.rfind(b"<")
        if cut > 0:
            yield rest[:cut].decode()
            rest = rest[cut:]
    yield rest.decode()


def scan_pieces(pieces: Iterable[str], block: Selector | None, fields: Sequence[Field]) -> Iterator[tuple[int, list[dict]]]:
    """For each piece of a page, its length and the rows that were complete with it."""
    scanner = _Scanner(fields, block)
    for piece in pieces:
        scanner.feed(piece)
        found, scanner.found = scanner.found, []
        yield len(piece), found
    scanner.finish()
    yield 0, scanner.found


def scan_page(html: str | None, fields: Sequence[Field]) -> dict:
    """Fields of a whole page."""
    return [row for _, found in scan_pieces([html or ""], None, fields) for row in found][0]


def scan_blocks(html: str | None, block: Selector, fields: Sequence[Field]) -> list[dict]:
    """Fields of every ``block`` element, in page order; fields are looked up inside each block."""
    return [row for _, found in scan_pieces([html or ""], block, fields) for row in found]


def _out_schema(df: DataFrame, key_cols: Sequence[str], extra: Sequence[T.StructField],
                fields: Sequence[Field]) -> T.StructType:
    by_name = {f.name: f for f in df.schema.fields}
    return T.StructType([by_name[k] for k in key_cols] + list(extra)
                        + [T.StructField(f.name, f.spark_type()) for f in fields])


def _scan_pages(df: DataFrame, key_cols: Sequence[str], schema: T.StructType, html_col: str, block: Selector | None,
                fields: Sequence[Field], seq_col: str | None = None) -> DataFrame:
    """One row per page, or per ``block`` of it: ``key_cols``, its number in ``seq_col`` if given, and the fields.

    Pages are decoded and parsed a piece at a time and what was found leaves the
    worker every few megabytes, so its memory grows neither with the table nor,
    beyond the stored bytes, with the page.
    """
    key_cols = list(key_cols)
    found_types = {f.name: _ARROW_TYPES[f.dataType.simpleString()] for f in schema.fields[len(key_cols):]}

    def as_batch(keys: pa.RecordBatch, pages: list[int], found: list[dict]) -> pa.RecordBatch:
        columns = keys.take(pa.array(pages, pa.int64())).columns
        columns += [pa.array([row[name] for row in found], kind) for name, kind in found_types.items()]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, html = batch.select(range(len(key_cols))), batch.column(len(key_cols))
            pages, found, size = [], [], 0
            for i in range(len(batch)):
                seq = 0
                for length, rows in scan_pieces(page_pieces(html[i]), block, fields):
                    for row in rows:
                        seq += 1
                        pages.append(i)
                        found.append(row | {seq_col: seq} if seq_col else row)
                    size += length
                    if size >= SCANNED_CHARACTERS:
                        yield as_batch(keys, pages, found)
                        pages, found, size = [], [], 0
            yield as_batch(keys, pages, found)

    return df.select(*key_cols, html_col).mapInArrow(run, schema)


def extract_page_fields(df: DataFrame, key_cols: Sequence[str], fields: Sequence[Field],
                        html_col: str = "html") -> DataFrame:
    """One row per input row: ``key_cols`` plus one column per field.

    Pages are parsed in the partitions they come in; repartition a table that
    scans as too few before passing it.
    """
    fields = tuple(fields)
    return _scan_pages(df, key_cols, _out_schema(df, key_cols, [], fields), html_col, None, fields)


def extract_blocks(df: DataFrame, key_cols: Sequence[str], block: Selector, fields: Sequence[Field],
                   seq_col: str, html_col: str = "html") -> DataFrame:
    """One row per ``block`` element of each page: ``key_cols``, 1-based ``seq_col``, fields."""
    fields = tuple(fields)
    schema = _out_schema(df, key_cols, [T.StructField(seq_col, T.IntegerType())], fields)
    return _scan_pages(df, key_cols, schema, html_col, block, fields, seq_col)
