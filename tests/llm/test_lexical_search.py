"""Ranked search against a plain version that scores every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, queries, k):
    """Every document scored for every query."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, query in wanted.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        rows += [(item, at, s[3], -s[0]) for at, s in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return rows


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "Ünder", "x1"] + ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(n))
    docs = [(i, draw(rng.randint(1, 60))) for i in range(900)]
    docs += [(900 + i, docs[i % 3][1]) for i in range(120)]  # equal texts, so equal scores
    docs += [(None, docs[5][1]), (7, docs[8][1]), (2000, None), (2001, ""), (2002, "-- !"), (2003, draw(30_000))]
    queries = [(i, draw(rng.randint(1, 30))) for i in range(12)] + [
        (3, "the rare-word"), (None, draw(5)), (20, None), (21, "nothing-matches-zzzz"), (22, docs[0][1])]
    return docs, queries


@pytest.mark.parametrize("rows_per_batch,most_chars", [(10_000, 4_000_000), (64, 4_000_000), (300, 150)])
def test_ranking_equals_full_scoring(spark, made, rows_per_batch, most_chars):
    docs, queries = made
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        got = lexical_search.search(
            spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
            spark.createDataFrame(queries, "item_id long, text string"), k=20, most_chars=most_chars).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, got)) == Counter(ranking(docs, queries, 20))


def test_accumulators_are_limited():
    """Documents that hold only the common term get no accumulator once they cannot rank."""
    rare = (np.arange(5), np.full(5, 100), 100)
    common = (np.arange(1000), np.full(1000, 3), 3)
    scores = lexical_search.accumulate([rare, common], 1000, k=5)
    assert scores[:5].tolist() == [103] * 5 and not scores[5:].any()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert [tuple(r) for r in lexical_search.search(docs, queries).collect()] == ranking([(1, "a b")], [(1, "a")], 50)
