import pytest

from revlens.plans import exports as X
from tests.compare import assert_same_rows, duck

QUERIES = [
    (X.cleaned_reviews, X.CLEANED_REVIEWS_SQL),
    (X.balanced_corpus, X.BALANCED_CORPUS_SQL),
    (X.clean_label_balance_exports, X.BALANCED_CORPUS_SQL),
    (X.label_counts, X.LABEL_COUNTS_SQL),
    (X.review_yield, X.REVIEW_YIELD_SQL),
    (X.translated_review_share, X.TRANSLATED_REVIEW_SHARE_SQL),
    (X.validate_raw_reviews, X.VALIDATE_RAW_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = str(data_root / scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_splits_rows_by_their_reasons(spark, data_root, scale):
    import re
    from collections import Counter

    from revlens.operators import reviews as R
    from revlens.sources.tables import read_table
    from tests import brute

    data_dir = str(data_root / scale)
    raw = read_table(spark, data_dir, "raw_reviews")
    places = {(r["batch_id"], r["place_no"]) for r in brute.table(data_dir, "place_info")}
    counts = Counter(tuple(r.values()) for r in brute.table(data_dir, "raw_reviews"))

    def good(row):
        b, p, _, star, _, comment = row
        return (star is not None and re.fullmatch(r"[1-5]", star) is not None and comment not in (None, "")
                and re.fullmatch(r"第[0-9]+則評論缺漏", comment) is None and (b, p) in places)

    clean, quarantined = R.split_valid_rows(R.row_occurrences(raw, read_table(spark, data_dir, "place_info")),
                                            raw.columns)
    assert Counter(tuple(r) for r in clean.collect()) == Counter({row: 1 for row in counts if good(row)})
    want = Counter({(*row, n): 1 for row, n in counts.items() if not good(row) or n > 1})
    assert Counter(tuple(r) for r in quarantined.collect()) == want
