"""Word languages: the chain against all label sequences, and made-up languages told apart."""

import itertools
import random

import numpy as np
import pytest

from marketlake.llm import word_languages as wl

SYLLABLES = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["és", "que", "eau", "ré"]}


def sentence(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    return [(i, sentence(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]


@pytest.fixture(scope="module")
def model(spark, docs):
    return wl.train(spark.createDataFrame(docs + [(None, "ka ri", None), (9, None, "aa")],
                                          "doc_id long, text string, lang string"))


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    evidence, steps = rng.uniform(0.1, 3, (5, 2, 3)), rng.uniform(0.1, 2, (3, 3))
    there = np.array([[True] * 5, [True] * 3 + [False] * 2]).T
    got, taken = wl.marginals(evidence, steps, there)
    counted = np.zeros((3, 3))
    for chain, length in ((0, 5), (1, 3)):
        want, total, pairs = np.zeros((length, 3)), 0, np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=length):
            weight = np.prod([evidence[t, chain, k] for t, k in enumerate(labels)])
            weight *= np.prod([steps[a, b] for a, b in zip(labels, labels[1:])])
            total += weight
            want[range(length), labels] += weight
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += weight
        assert np.allclose(got[:length, chain], want / total)
        counted += pairs / total
    assert np.allclose(taken, counted)


def test_unseen_documents(spark, model):
    rng = random.Random(99)
    rows = [(i, sentence(rng, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    got = wl.label_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 88 and all(0 <= r.score <= 1 for r in got)
    assert all(abs(sum(r.languages.values()) - 1) < 1e-5 for r in got)


def test_words_of_a_text_that_switches(spark, model):
    rng = random.Random(5)
    text = "\n".join(sentence(rng, lang, n) for lang, n in (("aa", 300), ("cc", 40), ("bb", 200)))
    docs = spark.createDataFrame([(1, text), (2, None), (3, " ")], "doc_id long, text string")
    runs = sorted((r for r in wl.language_runs(docs, model).collect()), key=lambda r: r.first_word)
    labels = [r.lang for r in runs for _ in range(r.n_words)]
    truth = ["aa"] * 300 + ["cc"] * 40 + ["bb"] * 200
    assert {r.doc_id for r in runs} == {1} and len(labels) == 540
    assert sum(a == b for a, b in zip(labels, truth)) >= 530
    whole = wl.label_documents(docs, model).where("doc_id = 1").first()
    letters = {lang: sum(len(w) for w, at in zip(text.split(), truth) if at == lang) for lang in SYLLABLES}
    assert all(abs(whole.languages[lang] - n / sum(letters.values())) < 0.03 for lang, n in letters.items())


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, "", "x"), (None, "12 34 !!", "x"), (3, "ka" * 200_000, "x"), (4, "ka ri " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = wl.label_documents(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa", "aa"] and [r.score for r in got[:3]] == [0, 0, 0]
    assert wl.label_documents(docs.limit(0), model).count() == 0
    nothing = wl.train(docs.select("doc_id", "text").selectExpr("*", "cast(null as string) as lang"))
    assert nothing is None and {r.lang_pred for r in wl.label_documents(docs, nothing).collect()} == {"und"}


def test_training_repeats(spark, docs, model):
    again = wl.train(spark.createDataFrame(docs[::-1], "doc_id long, text string, lang string").repartition(3))
    assert again.languages == model.languages and np.allclose(again.steps, model.steps)
