import pytest

from revlens.plans import corpus as C
from tests.compare import assert_same_rows, duck

QUERIES = [
    (C.tokenize_corpus, C.TOKENIZE_CORPUS_SQL),
    (C.length_histogram, C.LENGTH_HISTOGRAM_SQL),
    (C.length_cdf, C.LENGTH_CDF_SQL),
    (C.length_quantile, C.LENGTH_QUANTILE_SQL),
    (C.profile_review_lengths, C.PROFILE_REVIEW_LENGTHS_SQL),
    (C.char_length_profile, C.CHAR_LENGTH_PROFILE_SQL),
    (C.distinct_texts, C.DISTINCT_TEXTS_SQL),
    (C.label_dictionary, C.LABEL_DICTIONARY_SQL),
    (C.token_vocabulary, C.TOKEN_VOCABULARY_SQL),
    (C.corpus_sizes, C.CORPUS_SIZES_SQL),
    (C.strip_punctuation, C.STRIP_PUNCTUATION_SQL),
    (C.encode_eval_tokens, C.ENCODE_EVAL_TOKENS_SQL),
    (C.dropped_oov_tokens, C.DROPPED_OOV_TOKENS_SQL),
    (C.training_sequences, C.TRAINING_SEQUENCES_SQL),
    (C.decode_sequences, C.DECODE_SEQUENCES_SQL),
    (C.tfidf_keywords, C.TFIDF_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_jobs_match_sql(spark, data_root, job, sql, scale):
    data_dir = str(data_root / scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_split_is_exact_and_independent_of_partitioning(spark, data_root):
    import math

    data_dir = str(data_root / "sf0.01")
    test_sets = []
    for partitions in (1, 7):
        corpus = C.export_corpus(spark, data_dir).repartition(partitions).checkpoint()
        rows = C.split_rows(corpus).collect()
        test = sorted((r["batch_id"], r["place_no"], r["review_seq"], r["text"])
                      for r in rows if r["split"] == "test")
        assert len(test) == math.ceil(0.1 * len(rows))
        test_sets.append(test)
    assert test_sets[0] == test_sets[1]
