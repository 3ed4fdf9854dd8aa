"""Scores of whole documents against a plain forward-backward pass, and texts with very many lines."""

import math
import random

import numpy as np

from marketlake.llm import line_quality as lq


def plain_score(text, model):
    """Mean probability of good lines, weighted by length, one line after another."""
    features, lengths = lq.line_features(text)
    own = [(1.0, math.exp(float(row @ model.weights))) for row in features]
    step = np.exp(model.steps)
    forward, backward = [np.array(own[0])], [np.ones(2)]
    for e in own[1:]:
        message = (forward[-1] @ step) * e
        forward.append(message / message.sum())
    for e in own[:0:-1]:
        message = step @ (backward[-1] * e)
        backward.append(message / message.sum())
    both = [f * b for f, b in zip(forward, backward[::-1])]
    return sum(b[1] / b.sum() * (n + 1) for b, n in zip(both, lengths)) / sum(lengths + 1)


def made_texts():
    rng = random.Random(4)
    line = lambda: " ".join(rng.choices(["word", "Text", "!!", "$$ %%", "12", "é", ""], k=rng.randint(0, 12)))
    return ["\n".join(line() for _ in range(n)).encode() for n in (1, 2, 3, 5, 8, 40, 200, 1, 900)] + [b"", b"\n\n"]


def made_model():
    rng = np.random.default_rng(5)
    return lq.LineModel(rng.normal(size=lq.FEATURES), rng.normal(size=(2, 2)))


def test_scores_equal_a_plain_pass():
    texts, model = made_texts(), made_model()
    want = [plain_score(t, model) for t in texts]
    for cells in (1 << 18, 300, 1):
        assert np.allclose(model.score(texts, cells), want)


def test_slices_of_a_text_give_the_same_evidence():
    weights = made_model().weights
    for text in made_texts():
        whole, lengths = lq.line_evidence(text, weights)
        for at_once in (1, 2, 7):
            scores, same = lq.line_evidence(text, weights, at_once)
            assert np.allclose(scores, whole) and same.tolist() == lengths.tolist()


def test_many_lines_beside_small_texts():
    """Padding is bounded by lines, not by texts: one long text does not widen the others."""
    texts = [b"tiny"] * 255 + [b"ab\n" * 200_000]
    shapes = []
    plain = lq._marginals
    try:
        lq._marginals = lambda scores, *rest: shapes.append(scores.size) or plain(scores, *rest)
        made_model().score(texts)
    finally:
        lq._marginals = plain
    assert sum(shapes) < 300_000
