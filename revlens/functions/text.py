"""Column expressions for review text.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers the review site inserts into machine-translated reviews: the
# translation notice (with its trailing space) and the start of the original.
TRANSLATION_MARKER = "(由 Google 提供翻譯) "
ORIGINAL_MARKER = "(原始評論)"

# Placeholder the old export layout writes instead of a missing comment.
PLACEHOLDER_PATTERN = r"^第[0-9]+則評論缺漏\z"

# One token per Han character, one per maximal run of Latin letters and ASCII
# digits, one per any other code point.  Lossless: the tokens rejoin to the text.
TOKEN_PATTERN = r"\p{IsHan}|[\p{IsLatin}0-9]+|(?s:.)"

# Tokens that carry content: at least one letter or digit.
CONTENT_TOKEN_PATTERN = r"[\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_first(c: Column | str, marker: str) -> Column:
    """Remove only the first occurrence of ``marker``, wherever it is."""
    c = _col(c)
    at = F.instr(c, marker)
    return F.when(at > 0, F.overlay(c, F.lit(""), at, F.lit(len(marker)))).otherwise(c)


def keep_before(c: Column | str, marker: str) -> Column:
    """What precedes the first ``marker``; the whole text when it is absent."""
    return F.substring_index(_col(c), marker, 1)


def clean_text(c: Column | str, translation_marker: str = TRANSLATION_MARKER,
               original_marker: str = ORIGINAL_MARKER) -> Column:
    """Drop the first translation notice, then cut the appended original. No trimming."""
    return keep_before(remove_first(c, translation_marker), original_marker)


def is_placeholder(c: Column | str) -> Column:
    return _col(c).rlike(PLACEHOLDER_PATTERN)


def parse_star_text(c: Column | str) -> Column:
    """A star export field as int when it is exactly one digit 1-5, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[1-5]\z"), c.cast("int"))


def stars_from_label(c: Column | str) -> Column:
    """The digit 1-5 inside an aria-label such as '評等：4.0', else NULL."""
    digit = F.regexp_extract(_col(c), "([1-5])", 1)
    return F.when(digit != "", digit.cast("int"))


def label_stars(stars: Column | str, keep_three: bool = True) -> Column:
    """4-5 -> 'pos', 1-2 -> 'neg', 3 -> '3' (when ``keep_three``), else NULL."""
    s = _col(stars)
    out = F.when(s.isin(4, 5), F.lit("pos")).when(s.isin(1, 2), F.lit("neg"))
    if keep_three:
        out = out.when(s == 3, F.lit("3"))
    return out


def tokenize(c: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lossless token array of a text; '' gives []. NULL gives NULL."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def content_tokens(tokens: Column | str) -> Column:
    """Tokens holding at least one letter or digit."""
    return F.filter(_col(tokens), lambda t: t.rlike(CONTENT_TOKEN_PATTERN))


def char_length(c: Column | str) -> Column:
    """Unicode code points of a text."""
    return F.char_length(_col(c))


def strip_punctuation(c: Column | str) -> Column:
    """Each maximal run of Unicode punctuation (category P*) becomes one space."""
    return F.regexp_replace(_col(c), r"\p{P}+", " ")


def normalise_key(c: Column | str) -> Column:
    """Trim, drop all white space and lower-case Latin letters, for matching names."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), r"[\s\p{Z}]+", ""))
