import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revlens.operators.ranking import hash_boundary
from revlens.plans import files as FI
from revlens.plans import sentiment as SE
from tests.compare import assert_same_rows, duck
from revlens.plans.sql_fragments import CLEANED_REVIEWS_CTE, sql_tokens

QUERIES = [
    (SE.token_sentiment, SE.TOKEN_SENTIMENT_SQL),
    (SE.keyword_leaderboard, SE.KEYWORD_LEADERBOARD_SQL),
    (FI.export_place_reviews, FI.EXPORT_PLACE_REVIEWS_SQL),
    (FI.corpus_csv_roundtrip, FI.CORPUS_CSV_ROUNDTRIP_SQL),
    (FI.archive_review_pages, FI.ARCHIVE_REVIEW_PAGES_SQL),
]

CLEANED_TOKENS_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT unnest({sql_tokens('text')}) AS token FROM cleaned"
CLEANED_LENGTHS_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT len({sql_tokens('text')}) AS length FROM cleaned"


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = str(data_root / scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def _content_sets(texts):
    import regex

    token = regex.compile(r"\p{Han}|[\p{Latin}0-9]+|(?s:.)")
    latin = regex.compile(r"[\p{Latin}0-9]+")
    content = regex.compile(r"[\p{L}\p{N}]")
    out = []
    for key, text in texts:
        toks = {t.lower() if latin.fullmatch(t) else t for t in token.findall(text) if content.search(t)}
        if toks:
            out.append((key, frozenset(toks)))
    return out


def test_hash_boundary_keeps_equal_hashes_together(spark):
    df = spark.createDataFrame([(h,) for h in [-2 ** 63, -5, -5, -5, 0, 7, 2 ** 63 - 1]], "h long")
    assert [hash_boundary(df, F.col("h"), n) for n in (1, 2, 4, 5, 7, 8)] == [-2 ** 63, -5, -5, 0, 2 ** 63 - 1, None]
