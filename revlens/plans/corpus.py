"""Jobs over the balanced corpus: tokens, length profiles, dictionaries, sequences, splits.

The corpus is the balanced labelled corpus of the CSV batches.  Each job
states its result; the SQL constants beside them are DuckDB statements that
compute the same rows, used by the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import char_length, clean_text, strip_punctuation as strip_punct, tokenize
from revlens.operators import tokens as TK
from revlens.operators.ranking import smallest_by_hash
from revlens.plans.exports import cleaned_export_reviews, export_corpus
from revlens.plans.sql_fragments import CORPUS_CTE, sql_clean_text, sql_tokens
from revlens.session import fresh_dir, work_root
from revlens.sources.tables import read_table

CORPUS_KEY = ("batch_id", "place_no", "review_seq")
SEQUENCE_LENGTH = 64
HOLDOUT_SHARE = 0.1
SPLIT_SEED = 42

TOKENS_CTE = CORPUS_CTE + f""",
toks AS (SELECT *, {sql_tokens('text')} AS tokens FROM corpus)"""

TOKENIZE_CORPUS_SQL = f"""WITH {TOKENS_CTE}
SELECT batch_id, place_no, review_seq, label, tokens, CAST(len(tokens) AS INTEGER) AS length FROM toks"""

LENGTH_HISTOGRAM_SQL = f"""WITH {TOKENS_CTE}
SELECT CAST(len(tokens) AS INTEGER) AS length, count(*) AS n FROM toks GROUP BY 1"""

_PROFILE_FROM_HIST = """
prof AS (
  SELECT length, n, CAST(sum(n) OVER (ORDER BY length) AS BIGINT) AS cum_n, sum(n) OVER () AS total FROM hist
)"""

PROFILE_REVIEW_LENGTHS_SQL = f"""WITH {TOKENS_CTE},
hist AS (SELECT CAST(len(tokens) AS INTEGER) AS length, count(*) AS n FROM toks GROUP BY 1),
{_PROFILE_FROM_HIST}
SELECT length, n, cum_n, cum_n / total AS cdf,
       CAST((SELECT min(length) FROM prof WHERE 200 * cum_n >= 179 * total) AS INTEGER) AS q90
FROM prof"""

LENGTH_CDF_SQL = f"""WITH {TOKENS_CTE},
hist AS (SELECT CAST(len(tokens) AS INTEGER) AS length, count(*) AS n FROM toks GROUP BY 1),
{_PROFILE_FROM_HIST}
SELECT length, cum_n, cum_n / total AS cdf FROM prof"""

LENGTH_QUANTILE_SQL = f"""WITH {TOKENS_CTE},
hist AS (SELECT CAST(len(tokens) AS INTEGER) AS length, count(*) AS n FROM toks GROUP BY 1),
{_PROFILE_FROM_HIST}
SELECT CAST(min(length) AS INTEGER) AS length FROM prof WHERE 200 * cum_n >= 179 * total"""

CHAR_LENGTH_PROFILE_SQL = f"""WITH {CORPUS_CTE},
hist AS (SELECT CAST(length(text) AS INTEGER) AS length, count(*) AS n FROM corpus GROUP BY 1),
{_PROFILE_FROM_HIST}
SELECT length, n, cum_n, cum_n / total AS cdf,
       CAST((SELECT min(length) FROM prof WHERE 200 * cum_n >= 179 * total) AS INTEGER) AS q90
FROM prof"""

DISTINCT_TEXTS_SQL = f"WITH {CORPUS_CTE} SELECT DISTINCT text FROM corpus"

LABEL_DICTIONARY_SQL = f"""WITH {CORPUS_CTE},
firsts AS (SELECT label, min((batch_id, place_no, review_seq, text)) AS f FROM corpus GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY f) - 1 AS INTEGER) AS label_id FROM firsts"""

VOCAB_CTE = TOKENS_CTE + """,
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS token_id
  FROM (SELECT DISTINCT unnest(tokens) AS token FROM toks)
)"""

TOKEN_VOCABULARY_SQL = f"WITH {VOCAB_CTE} SELECT token, token_id FROM vocab"

CORPUS_SIZES_SQL = f"""WITH {VOCAB_CTE}
SELECT (SELECT count(*) FROM corpus) AS n_rows, (SELECT count(*) FROM vocab) AS vocab_size,
       (SELECT count(DISTINCT label) FROM corpus) AS label_size"""

STRIP_PUNCTUATION_SQL = f"""WITH {CORPUS_CTE}
SELECT batch_id, place_no, review_seq, label, regexp_replace(text, '\\p{{P}}+', ' ', 'g') AS text_out
FROM corpus"""

EVAL_ROWS_CTE = f"""
ev AS (
  SELECT evaluation, lower(trim(label)) AS label,
         {sql_tokens(sql_clean_text('evaluation'))} AS tokens
  FROM eval_reviews WHERE lower(trim(label)) IN ('pos', 'neg')
)"""

DROPPED_OOV_TOKENS_SQL = f"""WITH {VOCAB_CTE}, {EVAL_ROWS_CTE},
rows AS (SELECT row_number() OVER () AS r, tokens FROM ev),
occ AS (SELECT r, unnest(tokens) AS token FROM rows)
SELECT token, count(*) AS n, count(DISTINCT r) AS n_rows FROM occ
WHERE token NOT IN (SELECT token FROM vocab) GROUP BY token"""

ENCODE_EVAL_TOKENS_SQL = f"""WITH {VOCAB_CTE}, {EVAL_ROWS_CTE},
rows AS (SELECT row_number() OVER () AS r, * FROM ev),
occ AS (SELECT r, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM rows),
ids AS (SELECT r, list(token_id ORDER BY i) AS token_ids FROM occ JOIN vocab USING (token) GROUP BY r)
SELECT evaluation, label, coalesce(ids.token_ids, []::INTEGER[]) AS token_ids
FROM rows LEFT JOIN ids USING (r)"""

TRAINING_SEQUENCES_SQL = f"""WITH {VOCAB_CTE},
ldict AS (
  SELECT label, CAST(row_number() OVER (ORDER BY f) - 1 AS INTEGER) AS label_id
  FROM (SELECT label, min((batch_id, place_no, review_seq, text)) AS f FROM corpus GROUP BY label)
),
rows AS (SELECT row_number() OVER () AS r, * FROM toks),
occ AS (SELECT r, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM rows),
ids AS (SELECT r, list(token_id ORDER BY i) AS a FROM occ JOIN vocab USING (token) GROUP BY r),
seq AS (SELECT rows.*, coalesce(ids.a, []::INTEGER[]) AS a FROM rows LEFT JOIN ids USING (r))
SELECT batch_id, place_no, review_seq,
       CASE WHEN len(a) >= {SEQUENCE_LENGTH} THEN a[len(a) - {SEQUENCE_LENGTH} + 1:]
            ELSE list_concat(a, list_transform(range({SEQUENCE_LENGTH} - len(a)), lambda x: 0)) END AS token_ids,
       label_id,
       list_transform(range((SELECT count(*) FROM ldict)), lambda k: CASE WHEN k = label_id THEN 1 ELSE 0 END)
         AS one_hot
FROM seq JOIN ldict USING (label)"""

DECODE_SEQUENCES_SQL = f"""WITH {VOCAB_CTE},
rows AS (SELECT row_number() OVER () AS r, * FROM toks),
occ AS (SELECT r, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i, len(tokens) AS m FROM rows),
tail AS (SELECT r, i, token FROM occ JOIN vocab USING (token) WHERE i > m - {SEQUENCE_LENGTH}),
dec AS (SELECT r, string_agg(token, '' ORDER BY i) AS text_out FROM tail GROUP BY r)
SELECT batch_id, place_no, review_seq, coalesce(text_out, '') AS text_out FROM rows LEFT JOIN dec USING (r)"""

TFIDF_KEYWORDS_SQL = f"""WITH {TOKENS_CTE},
docs AS (SELECT row_number() OVER () AS d, list_filter(tokens, lambda t: regexp_matches(t, '[\\p{{L}}\\p{{N}}]')) AS t
         FROM toks),
occ AS (SELECT d, unnest(t) AS token FROM docs),
agg AS (SELECT token, count(*) AS tf, count(DISTINCT d) AS df FROM occ GROUP BY token),
scored AS (SELECT token, tf, df, tf * ln((SELECT count(*) FROM docs) / df) AS score FROM agg)
SELECT CAST(row_number() OVER (ORDER BY score DESC, token) AS INTEGER) AS rank, token, tf, df, score
FROM scored ORDER BY score DESC, token LIMIT 100"""


# ---------------------------------------------------------------- shared inputs

def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with ``tokens`` and ``length``."""
    return TK.with_tokens(export_corpus(spark, data_dir))


def saved_vocabulary(spark: SparkSession, tokens: DataFrame, name: str = "vocabulary") -> DataFrame:
    """Build the vocabulary of ``tokens``, save it for scoring, and return it read back."""
    path = fresh_dir(spark, name)
    TK.build_vocabulary(tokens).write.parquet(path)
    return spark.read.parquet(path)


def eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows with a usable label: (evaluation, label, tokens); label trimmed, lower-cased."""
    ev = read_table(spark, data_dir, "eval_reviews")
    label = F.lower(F.trim("label"))
    return (ev.filter(label.isin("pos", "neg"))
            .select("evaluation", label.alias("label"), tokenize(clean_text("evaluation")).alias("tokens")))


# ---------------------------------------------------------------- jobs

def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless tokens of every corpus text and their count."""
    return corpus_tokens(spark, data_dir).select(*CORPUS_KEY, "label", "tokens", "length")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus reviews per token length."""
    return TK.length_histogram(corpus_tokens(spark, data_dir))


def profile_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per token length, running share, and the 90 percent padding length on every row."""
    return TK.length_profile(TK.length_histogram(corpus_tokens(spark, data_dir)))


def length_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of corpus reviews at or below each token length."""
    return profile_review_lengths(spark, data_dir).select("length", "cum_n", "cdf")


def length_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padding length: 90 percent of reviews (share rounded to two decimals) fit in it."""
    return TK.length_quantile(profile_review_lengths(spark, data_dir))


def char_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the token-length profile, but counting Unicode code points."""
    lengths = export_corpus(spark, data_dir).select(char_length("text").alias("length"))
    return TK.length_profile(TK.length_histogram(lengths))


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus texts, compared exactly."""
    return export_corpus(spark, data_dir).select("text").distinct()


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus labels numbered from 0 in order of first appearance."""
    return TK.label_dictionary(export_corpus(spark, data_dir), [*CORPUS_KEY, "text"])


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct corpus token with an id 1..V in binary order; saved for scoring."""
    vocab = saved_vocabulary(spark, corpus_tokens(spark, data_dir))
    return vocab


def corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows, distinct tokens and distinct labels, in one row from one aggregation."""
    toks = corpus_tokens(spark, data_dir)
    rows = toks.select(F.lit(1).alias("_row"), F.col("label"), F.lit(None).cast("string").alias("token"))
    occurrences = toks.select(F.lit(0).alias("_row"), F.lit(None).cast("string").alias("label"),
                              F.explode("tokens").alias("token"))
    both = rows.unionByName(occurrences)
    return both.agg(F.sum("_row").cast("long").alias("n_rows"),
                    F.count_distinct("token").alias("vocab_size"),
                    F.count_distinct("label").alias("label_size"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded id sequences (length 64, last ids kept) and one-hot labels of every corpus row."""
    toks = corpus_tokens(spark, data_dir).checkpoint()
    vocab = saved_vocabulary(spark, toks)
    labels = TK.label_dictionary(toks, [*CORPUS_KEY, "text"]).checkpoint()
    k = labels.count()
    # The vocabulary holds every corpus token, so only the tokens that stay need a lookup.
    last_tokens = TK.last_items("tokens", SEQUENCE_LENGTH).alias("tokens")
    encoded = TK.encode_tokens(toks.select(*CORPUS_KEY, "label", last_tokens), vocab)
    return (TK.encode_labels(encoded, labels)
            .select(*CORPUS_KEY, TK.pad_sequence("token_ids", SEQUENCE_LENGTH).alias("token_ids"),
                    "label_id", TK.one_hot("label_id", k).alias("one_hot")))


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences turned back into text (padding dropped)."""
    toks = corpus_tokens(spark, data_dir).checkpoint()
    vocab = saved_vocabulary(spark, toks)
    # The vocabulary holds every corpus token, so only the tokens that stay need a lookup.
    last_tokens = TK.last_items("tokens", SEQUENCE_LENGTH).alias("tokens")
    encoded = TK.encode_tokens(toks.select(*CORPUS_KEY, last_tokens), vocab)
    padded = encoded.select(*CORPUS_KEY, TK.pad_sequence("token_ids", SEQUENCE_LENGTH).alias("token_ids"))
    return TK.decode_ids(padded, vocab).select(*CORPUS_KEY, "text_out")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of all columns of a row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def split_rows(df: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED, hashed: Column | None = None) -> DataFrame:
    """Add ``split``: exactly ceil(share * N) rows 'test', the rest 'train'.

    Membership is the rows with the smallest seeded 64-bit hash of the row's
    content and key, so it depends only on the seed and the rows, never on
    partitioning or run.  ``df`` should be materialised: it is read up to six times.
    A table that keeps only some columns may bring the :func:`row_hash` of the whole rows as ``hashed``.
    """
    n = df.count()
    n_test = math.ceil(share * n)
    flagged = smallest_by_hash(df, row_hash(df, seed) if hashed is None else hashed, n_test, "_test")
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10 percent hold-out of the corpus, not stratified."""
    work_root(spark)
    corpus = export_corpus(spark, data_dir).checkpoint()
    return split_rows(corpus).select(*CORPUS_KEY, "label", "split")


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus variant with each run of Unicode punctuation replaced by one space."""
    return export_corpus(spark, data_dir).select(*CORPUS_KEY, "label", strip_punct("text").alias("text_out"))


def tfidf_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most characteristic content tokens of the corpus, one document per review."""
    toks = corpus_tokens(spark, data_dir).checkpoint()
    return TK.tfidf_top(toks, toks.count(), k)


def encode_eval_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation texts as ids of the corpus vocabulary, unknown tokens removed."""
    vocab = saved_vocabulary(spark, corpus_tokens(spark, data_dir))
    return TK.encode_tokens(eval_rows(spark, data_dir), vocab) \
        .select("evaluation", "label", "token_ids")


def dropped_oov_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation tokens the corpus vocabulary lacks, with occurrences and rows holding them."""
    vocab = saved_vocabulary(spark, corpus_tokens(spark, data_dir))
    return TK.out_of_vocabulary(eval_rows(spark, data_dir), vocab)


def cleaned_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned review of the CSV batches (unbalanced) with tokens and length."""
    return TK.with_tokens(cleaned_export_reviews(spark, data_dir))

