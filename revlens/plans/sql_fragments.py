"""DuckDB SQL pieces shared by the SQL statements of job results that tests compare jobs against."""

from revlens.functions.parse import CATEGORY_NO_SLOT_SENTINEL, SENTINELS
from revlens.functions.text import ORIGINAL_MARKER, TRANSLATION_MARKER

SENTINELS_CTE = "sentinels(value) AS (VALUES " + ", ".join(
    f"('{value}')" for value in (*SENTINELS.values(), CATEGORY_NO_SLOT_SENTINEL)) + ")"

_T = TRANSLATION_MARKER
_O = ORIGINAL_MARKER


def sql_clean_text(c: str) -> str:
    """Remove the first translation notice, keep what precedes the first original marker."""
    stripped = (f"CASE WHEN strpos({c}, '{_T}') > 0 THEN substr({c}, 1, strpos({c}, '{_T}') - 1) || "
                f"substr({c}, strpos({c}, '{_T}') + {len(_T)}) ELSE {c} END")
    return f"split_part({stripped}, '{_O}', 1)"


PLACEHOLDER_SQL = "regexp_matches(comment, '^第[0-9]+則評論缺漏$')"

# Cleaned reviews of the CSV batches.
CLEANED_REVIEWS_CTE = f"""
kept AS (
  SELECT DISTINCT batch_id, place_no, review_seq, star, time_text, comment FROM raw_reviews
  WHERE comment IS NOT NULL AND comment <> '' AND NOT {PLACEHOLDER_SQL}
),
cleaned AS (
  SELECT batch_id, place_no, review_seq, stars,
         CASE WHEN stars IN (4, 5) THEN 'pos' WHEN stars IN (1, 2) THEN 'neg' WHEN stars = 3 THEN '3' END AS label,
         time_text, {sql_clean_text('comment')} AS text
  FROM (SELECT *, CASE WHEN regexp_matches(star, '^[1-5]$') THEN CAST(star AS INTEGER) END AS stars FROM kept)
)"""

# Balanced corpus of the CSV batches, on top of CLEANED_REVIEWS_CTE.
CORPUS_CTE = CLEANED_REVIEWS_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, place_no
                               ORDER BY review_seq, text, time_text NULLS FIRST) AS rn
  FROM cleaned WHERE label = 'pos'
),
corpus AS (
  SELECT batch_id, place_no, review_seq, text, label FROM cleaned WHERE label = 'neg'
  UNION ALL
  SELECT batch_id, place_no, review_seq, text, label FROM numbered WHERE (rn - 1) % 10 = 0
)"""

# Token list of a text, the same pattern as the Spark tokenizer.
SQL_TOKEN_PATTERN = r"\p{Han}|[\p{Latin}0-9]+|(?s:.)"


def sql_tokens(c: str) -> str:
    return f"regexp_extract_all({c}, '{SQL_TOKEN_PATTERN}')"
