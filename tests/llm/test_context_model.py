"""Language-model scores against a direct computation over all texts at once."""

from collections import Counter
from math import isclose, log, log10

from pyspark.sql import functions as F

from revlens.llm.context_model import ContextTree, score_texts

TREE = ContextTree(smoothing=(5.0, 2.0), min_count=3, block_tokens=40)
SCHEMA = "doc_id long, text string, source string, n_tokens long"


def made_up_rows():
    """Texts of a tiny grammar, with odd ones among them; the columns beside them clash with the results' names."""
    words = ["the", "cat", "dog", "sat", "ran", "on", "mat."]
    texts = [" ".join(words[(i * k + k * k) % 7] for k in range(3 + i % 9)) for i in range(60)]
    texts += ["The cat sat on the mat.", "the cat sat on the mat.", None, "", "  \t\n", "unseen words", "x " * 300]
    return [(i, text, "s", 0) for i, text in enumerate(texts)] + [(None, "the cat", "s", 0), (3, texts[3], "s", 0)]


def direct_scores(rows, tree):
    texts = [((doc is not None and doc % 10 != 0), (text or "").lower().split() + [None]) for doc, text, *_ in rows]
    counts, states = Counter(), set()
    for learn, tokens in texts:
        for i in range(len(tokens)):
            for depth in range(min(i, len(tree.smoothing)) + 1):
                counts[tuple(tokens[i - depth:i + 1])] += learn
    n = sum(count for gram, count in counts.items() if len(gram) == 1)
    v = sum(len(gram) == 1 and count > 0 for gram, count in counts.items())

    def chance(tokens, i, less=0):
        """Probability of a token from its longest state; the next longer context's, if a candidate, beside it."""
        p = (counts[tokens[i],] + 0.1) / (n + 0.1 * (v + 1))
        for depth, smoothing in enumerate(tree.smoothing, 1):
            context = tuple(tokens[i - depth:i])
            if i >= depth and context in states:
                p = (counts[(*context, tokens[i])] + smoothing * p) / (counts[context] + smoothing)
        return p

    for depth, smoothing in enumerate(tree.smoothing, 1):
        gains = Counter()
        for learn, tokens in texts:
            for i in range(depth, len(tokens) if learn else 0):
                context = tuple(tokens[i - depth:i])
                if all(counts[context[k:]] >= tree.min_count for k in range(depth)) and counts[context] >= tree.min_count:
                    p = chance(tokens, i)
                    own = counts[(*context, tokens[i])] - 1
                    gains[context] += log((own + smoothing * p) / (counts[context] - 1 + smoothing) / p)
        states |= {context for context, gain in gains.items() if gain > 0.1}
        assert not any(-0.1 < gain <= 0.1 for gain in gains.values())  # the rows leave no close decision
    return n, states, [(len(tokens), sum(counts[t,] > 0 for t in tokens), sum(log10(chance(tokens, i)) for i in range(len(tokens))))
                       for _, tokens in texts]


def test_scores_equal_a_direct_computation(spark):
    rows = made_up_rows()
    n, states, want = direct_scores(rows, TREE)
    assert {len(context) for context in states} == {1, 2}
    scored = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 10 != 0, tree=TREE).collect()
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in scored)
    expected = sorted((row[0] is None, row[0] or 0, tokens, known, n, score) for row, (tokens, known, score) in zip(rows, want))
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert all(isclose(g[5], e[5], rel_tol=1e-9) for g, e in zip(got, expected))


def test_no_texts_and_none_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True), tree=TREE).collect() == []
    row = score_texts(spark.createDataFrame([(1, "a b", "s", 0)], SCHEMA), F.lit(False), tree=TREE).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)
