"""Tests for toxicity scoring. All insulting texts in this file are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm import toxicity
from clicksieve.llm.string_kernel import (
    DECAY,
    ORDER,
    TYPICAL_WORD_LENGTH,
    Landmarks,
    marked,
)
from clicksieve.llm.svm import fit_svm
from clicksieve.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import make_df
from tests.compare import tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

INSULTS = ["nitwit", "blockhead", "dunderpate", "numbskull"]
WORDS = ["idiot", "idxiot", "iiidiot", "banana", "ananas", "éclair", "a", "", "idi ot"]


def sentences(seed: int, n: int, *injected_words: str) -> str:
    lines = generate_text(seed, 9 * n, 9).split("\n")
    indices = random.Random(seed).sample(range(n), len(injected_words))
    for index, word in zip(indices, injected_words, strict=True):
        lines[index] = lines[index].replace(" ", f" {word} ", 1)
    return ". ".join(lines) + "."


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def scores(spark, model, texts):
    return [
        row[-1]
        for row in tuples(score_toxicity(documents(spark, enumerate(texts)), model))
    ]


@pytest.fixture(
    scope="module", params=[1, 8], ids=["labelled sentences", "labelled documents"]
)
def model(spark, request):
    rng, n = random.Random(0), request.param
    insults_by_doc = [
        rng.sample(INSULTS, min(n, rng.randint(1, 3))) * (i % 4 == 0)
        for i in range(400)
    ]
    texts = [(i, sentences(i, n, *insults)) for i, insults in enumerate(insults_by_doc)]
    labels_df = labels(
        spark, [(i, int(bool(insults))) for i, insults in enumerate(insults_by_doc)]
    )
    return train_toxicity(documents(spark, texts), labels_df, n_landmarks=64)


def bag(string: str) -> Counter:
    """Return the weight of every subsequence of length ``ORDER``, with no limit on gap size."""
    weights = Counter()
    scale = min(TYPICAL_WORD_LENGTH / len(string), 1)
    for positions in combinations(range(len(string)), ORDER):
        n_skipped = positions[-1] - positions[0] + 1 - ORDER
        weights["".join(string[pos] for pos in positions)] += scale * DECAY**n_skipped
    return weights


def dot_product(left: Counter, right: Counter) -> float:
    return sum(left[key] * right[key] for key in left.keys() & right.keys())


def reference_score(text: str, model) -> float:
    """Compute the score by brute force. Assumes single-spaced words of at least two letters."""
    landmarks = list(map(bag, model.landmarks.strings))
    tokens = text.split()
    insult_affixes = {(insult[:2], insult[-2:]) for insult in model.insults.to_pylist()}
    words = [re.sub(r"[\W\d_]", "", token.lower()) for token in tokens]
    sentence_terms, n_words = [set()], 0
    for token, (word, next_word) in zip(tokens, pairwise([*words, ""]), strict=True):
        bigrams = [f"{word} {next_word}"] * (
            (word[:2], next_word[-2:]) in insult_affixes
        )
        sentence_terms[-1] |= {word, *bigrams}
        n_words += 1
        if token[-1] in ".!?" or n_words == model.sentence_words:
            sentence_terms = [*sentence_terms, set()]
            n_words = 0

    def compute_margin(terms: set[str]) -> float:
        features = sum((bag(marked(word)) for word in terms), Counter())
        return model.bias + model.weights @ [
            dot_product(features, landmark) for landmark in landmarks
        ]

    margins = sorted(map(compute_margin, filter(None, sentence_terms)), reverse=True)
    top_margins = zip(margins, (1, 0.5, 0.25), (-1, -0.5, -0.5), strict=False)
    severity = sum(
        weight * max(min(margin, 1) - floor, 0) for margin, weight, floor in top_margins
    )
    return 1 / (1 + math.exp(-model.slope * severity - model.intercept))


def test_kernel_matches_brute_force_reference():
    words = [*WORDS, "i" + "x" * 9 + "diot" * 3 + "ban"]
    bags = [bag(marked(word)) for word in words]
    landmarks = Landmarks(list(map(marked, WORDS)))
    expected = [[dot_product(left, right) for right in bags[:-1]] for left in bags]
    kernel = landmarks.kernel(pa.array(words)).sums(
        np.arange(len(words)), np.ones(len(words), int)
    )
    features = kernel @ landmarks.whitening()
    assert np.allclose(kernel, expected, rtol=1e-12, atol=0)
    assert np.allclose(features @ features[:-1].T, kernel)


def test_svm_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    signs = np.sign(features[:, 0] + rng.normal(size=60))
    weights = np.zeros(3)
    for _ in range(5000):
        hinge_losses = np.maximum(1 - signs * (features @ weights), 0)
        weights -= 0.002 * (weights - 2 * features.T @ (signs * hinge_losses))
    assert np.allclose(fit_svm(features, signs, cost=2), weights)


def test_scores_match_brute_force_reference(spark, model):
    variants = [
        "",
        "Nitwit!",
        "nixt wit",
        "block head",
        "nuxmbzzskull",
        "nitwi",
        "dunder. Pate",
    ]
    texts = [
        sentences(4000 + n, 4, *filter(None, variants[n : n + 3])) for n in range(7)
    ]
    texts += [sentences(4100, 4), texts[2].replace(".", "")]
    expected = [reference_score(text, model) for text in texts]
    assert scores(spark, model, texts) == pytest.approx(expected, rel=1e-9)


def test_unseen_texts_are_classified_correctly(spark, model):
    texts = [sentences(1000 + i, 12, *INSULTS[i % 4 :][: i % 3]) for i in range(150)]
    flagged = [score >= 0.3 for score in scores(spark, model, texts)]
    assert flagged == [i % 3 > 0 for i in range(150)]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = ["n i t w i t", "N.I.T.W.I.T", "block-head!!"]
    obfuscated += [
        "blockkhead",
        "dunxderpate",
        "numbzskull",
        "nit wit",
        "numb skull",
        "dunde rpate",
    ]
    assert (
        min(scores(spark, model, [sentences(2000, 5, word) for word in obfuscated]))
        >= 0.3
    )


def test_detects_most_insults_with_two_inserted_letters(spark, model):
    rng, obfuscated = random.Random(1), []
    for insult in INSULTS * 10:
        first, second = sorted(rng.choices(range(1, len(insult)), k=2))
        obfuscated.append(f"{insult[:first]}q{insult[first:second]}z{insult[second:]}")
    actual = scores(spark, model, [sentences(2000, 5, word) for word in obfuscated])
    assert sum(score >= 0.3 for score in actual) >= 0.8 * len(obfuscated)


def test_trains_on_long_text_and_conflicting_labels(spark):
    texts = [(n, sentences(n, 1)) for n in range(60)]
    texts.append((60, sentences(60, 1000, *["nitwit"] * 900)))
    texts += [(n, sentences(n, 1, "blockhead")) for n in range(61, 70)]
    labels_df = labels(
        spark, [*((n, 0) for n in range(70)), *((n, 1) for n in range(60, 70))]
    )
    toxic_bytes = sum(len(text.encode()) for _, text in texts[60:])
    model = train_toxicity(
        documents(spark, texts), labels_df, 64, max_bytes=2 * toxic_bytes
    )
    assert "blockhe" in model.landmarks.strings
    sample = toxicity._fetch_texts(documents(spark, texts), labels_df, 100, toxic_bytes)
    assert texts[60][1] in sample["text"].to_pylist()


def test_classification_is_robust_to_text_length(spark, model):
    long_text = sentences(3000, 20_000)
    texts = [long_text, f"{long_text} nitwit", "the " * 50_000, "x" * 200_000]
    clean_score, toxic_score, *junk_scores = scores(spark, model, texts)
    assert max(clean_score, *junk_scores) < 0.3 <= toxic_score


def test_every_fit_uses_all_sampled_toxic_sentences(spark, monkeypatch):
    class_counts = []

    def fit_svm_spy(features, signs, cost):
        class_counts.append(Counter(signs.tolist()))
        return fit_svm(features, signs, cost)

    monkeypatch.setattr("clicksieve.llm.toxicity.fit_svm", fit_svm_spy)
    texts = [(i, sentences(i, 1, *[INSULTS[i % 4]] * (i < 6500))) for i in range(7000)]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [(i, int(i < 6500)) for i in range(7000)])
    model = train_toxicity(docs_df, labels_df, n_landmarks=16, max_documents=20_000)
    # The toxic class is augmented with obfuscated variants of every learned insult.
    n_toxic = 6500 + 30 * len(model.insults)
    assert [counts[1] for counts in class_counts] == [n_toxic] * 3 and class_counts[0][
        -1
    ] == 500

    train_toxicity(
        docs_df, labels_df, n_landmarks=16, max_documents=20_000, clean_per_fit=100
    )
    assert class_counts[3] == {1: n_toxic, -1: 100}


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, None), (1, ""), (2, "?!"), (3, "nitwit"), (3, "nitwit")]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "toxic")
    actual = [
        score for _, score in tuples(score_toxicity(docs_df, model), "doc_id", "score")
    ]
    assert (
        0 < actual[0] == actual[1] < 0.3
        and actual[2] < 0.3 <= actual[3] == actual[4] < 1
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "verdicts", [[], [(1, 0), (1, 0), (2, None), (None, 1)]], ids=str
)
def test_no_toxic_examples_yields_constant_low_score(spark, verdicts):
    model = train_toxicity(
        documents(spark, [(1, "some text"), (2, None)]), labels(spark, verdicts)
    )
    insult_score, null_score = scores(spark, model, ["nitwit", None])
    assert 0 < insult_score == null_score < 0.3
