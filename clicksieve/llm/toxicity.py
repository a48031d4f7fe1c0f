"""Score toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all pairs of their
distinct words (a set kernel; Gaertner et al., 2002). It is approximated with Nystroem landmarks,
which are substrings of insults and of similar-looking clean words. The SVM is therefore linear in a
few hundred features, and each word's contribution to the margin can be computed once. A document's
score depends only on its few most toxic sentences, regardless of its length.

Words are normalised to their lower-case letters, so "I.D.I.O.T" and "i d i o t" both become "idiot".
The kernel allows gaps to handle inserted letters, and the training data is augmented with such
obfuscations. Subsequences also span the space between two words that could be a split insult.
"""

import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    sha2,
)

from clicksieve.llm.batches import (
    BoundedCache,
    chunk_ranges,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from clicksieve.llm.columns import sample_by_hash, text_or_empty
from clicksieve.llm.sentences import Sentences, label_sentences
from clicksieve.llm.string_kernel import ORDER, SparseKernel, Landmarks, marked
from clicksieve.llm.svm import fit_platt_scaling, fit_svm, sigmoid
from clicksieve.operators.joins import union_by_name
from clicksieve.storage.scratch import materialize

_SPACE_BETWEEN_LONE_LETTERS = r" (?<=(?<!\S)\p{L} )(?=\p{L}(?!\p{L}))"
# Weights of a text's three most toxic sentences, and the margin above which each contributes.
_RANK_WEIGHTS = np.array([1.0, 0.5, 0.25])
_RANK_FLOORS = np.array([-1.0, -0.5, -0.5])
_TRAINING_ROUNDS = 3
_LANDMARK_LENGTH = ORDER + 1


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of a trained toxicity classifier.

    A sentence's margin is ``bias`` plus the weighted kernel values between its words and the
    ``landmarks``. A text's log odds of being toxic are ``slope * severity + intercept``, where
    severity aggregates its margins. ``sentence_words`` and the learned ``insults`` control
    tokenisation.
    """

    sentence_words: int
    insults: pa.Array
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


class _TrainingExamples(NamedTuple):
    """The sampled ``sentences`` and the training data derived from them.

    ``toxic`` and ``clean`` are sentence indices, ``typical`` scores each word's association with
    toxic sentences, and ``disguised`` holds obfuscated variants of the learned ``insults``.
    """

    sentences: Sentences
    toxic: np.ndarray
    clean: np.ndarray
    typical: np.ndarray
    insults: pa.Array
    disguised: pa.Array


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_landmarks: int = 512,
    max_documents: int = 8000,
    max_bytes: int = 12 << 20,
    cost: float = 10.0,
    clean_per_fit: int = 6000,
    variants_per_insult: int = 30,
    sentence_words: int = 32,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a deterministic sample of at most ``max_documents`` whole texts and ``max_bytes``
    of text, with both limits split evenly between the classes. Texts may be single sentences. Every
    sentence of a clean text is labelled clean. In a longer toxic text, only the sentences containing
    a word typical of toxic texts are labelled toxic.

    Every round trains on all sampled toxic sentences, each taking ``n_landmarks`` floats of memory.
    The first round draws ``clean_per_fit`` clean sentences at random, and each later round adds up
    to that many hard negatives: the clean sentences in the full sample that the previous round
    scored as most toxic. Each learned insult is also augmented with ``variants_per_insult``
    obfuscated variants, which have one or two letters inserted.

    In both training and scoring, text without a full stop is split into sentences of
    ``sentence_words`` words, so that weak similarities do not accumulate over thousands of words.
    No words are dropped.

    Null ids and null labels are ignored, conflicting labels resolve to toxic, and identical texts
    are deduplicated. A very long text is sampled like any other unless it alone exceeds its class's
    byte budget. If either class has no texts, the model predicts the smoothed toxic label rate for
    every text.
    """
    doc_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
    )
    n_toxic, n_labels = doc_labels.agg(count_if("toxic"), count("*")).first()
    sampled_labels = union_by_name(
        sample_by_hash(doc_labels.filter(col("toxic")), n_toxic, max_documents // 2),
        sample_by_hash(
            doc_labels.filter(~col("toxic")), n_labels - n_toxic, max_documents // 2
        ),
    )
    sample = _fetch_texts(documents, sampled_labels, max_documents // 2, max_bytes // 2)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    examples = _build_examples(texts, is_toxic, sentence_words, variants_per_insult)
    landmarks, weights, bias, word_scores = _fit_svm(
        examples, n_landmarks, cost, clean_per_fit
    )
    prior = (n_toxic + 0.1) / (n_labels + 1)
    calibration = fit_platt_scaling(
        _compute_severity(examples.sentences, word_scores, bias), is_toxic, prior
    )
    return ToxicityModel(
        sentence_words, examples.insults, landmarks, weights, bias, *calibration
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, based solely on the full ``text``.

    A null or empty text scores like a sentence with no informative words. No shuffle is required.
    """

    @arrow_udf("double")
    def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def score_words(words: pa.Array) -> pa.Array:
            word_strings = words.cast(pa.large_string())
            return pa.array(model.landmarks.kernel(word_strings).times(model.weights))

        word_score_cache = BoundedCache(score_words)
        for texts in iter_text_chunks(arrays):
            sentences = Sentences.of(texts, model.sentence_words, model.insults)
            word_scores = word_score_cache(
                sentences.vocabulary.cast(pa.large_binary())
            ).to_numpy()
            severity = _compute_severity(sentences, word_scores, model.bias)
            yield pa.array(sigmoid(model.slope * severity + model.intercept))

    return documents.withColumn("score", score_batches(_preprocess_text()))


def _preprocess_text() -> Column:
    """Join spaced-out letters in the text and replace each line break with a full stop."""
    joined = regexp_replace(
        make_valid_utf8(text_or_empty()), _SPACE_BETWEEN_LONE_LETTERS, ""
    )
    return replace(joined, lit("\n"), lit(". "))


def _compute_severity(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    """Return each text's weighted sum of how far its top sentence margins exceed ``_RANK_FLOORS``."""
    margins = sentences.sums(word_scores) + bias
    text_indices = offsets_to_segment_ids(sentences.bounds)
    order = np.lexsort((-margins, text_indices))
    ranks = np.arange(len(text_indices)) - sentences.bounds[text_indices]
    is_top = ranks < len(_RANK_WEIGHTS)
    excess = np.minimum(margins[order[is_top]], 1) - _RANK_FLOORS[ranks[is_top]]
    weighted = np.maximum(excess, 0) * _RANK_WEIGHTS[ranks[is_top]]
    return np.bincount(text_indices[is_top], weighted, len(sentences.bounds) - 1)


def _fetch_texts(
    documents: DataFrame, sampled_labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` distinct texts and ``max_bytes`` bytes of text per class."""
    texts = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", _preprocess_text().alias("text"))
        .distinct()
        .withColumns({"lot": sha2("text", 256), "size": octet_length("text")})
    )
    class_window = Window.partitionBy("toxic").orderBy("lot")
    within_budget = (F.sum("size").over(class_window) <= max_bytes) & (
        count("*").over(class_window) <= max_rows
    )
    selected = (
        texts.filter(col("size") <= max_bytes)
        .withColumn("fits", within_budget)
        .filter("fits")
    )
    selected = selected.select("toxic", "lot")
    sample = texts.join(broadcast(selected), ["toxic", "lot"]).toArrow()
    return sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])


def _build_examples(
    texts: pa.Array, is_toxic: np.ndarray, sentence_words: int, variants_per_insult: int
) -> _TrainingExamples:
    base_sentences = Sentences.of(texts, sentence_words)
    toxic_ids, clean_ids, is_cue = label_sentences(base_sentences, is_toxic)
    toxic_counts, clean_counts = (
        np.bincount(base_sentences.words_of(ids), None, len(is_cue))
        for ids in (toxic_ids, clean_ids)
    )
    association_scores = (
        toxic_counts / (clean_counts + 1) * np.where(is_cue, len(toxic_ids), 1)
    )
    # A very rare cue word may be label noise, which augmentation would amplify.
    insults = base_sentences.vocabulary.filter(
        is_cue & (toxic_counts > 10 * (clean_counts + 0.5))
    )
    sentences = Sentences.of(texts, sentence_words, insults)
    return _TrainingExamples(
        sentences,
        toxic_ids,
        clean_ids,
        association_scores,
        insults,
        _obfuscate_insults(insults, variants_per_insult),
    )


def _fit_svm(
    examples: _TrainingExamples, n_landmarks: int, cost: float, clean_per_fit: int
) -> tuple[Landmarks, np.ndarray, float, np.ndarray]:
    """Fit the SVM and return its landmarks, weights, bias and per-word margin contributions.

    Uses hard negative mining: between rounds, the highest-scoring clean sentences are added to the
    training set, and the clean words that drive false positives supply additional landmarks.
    """
    sentences = examples.sentences
    clean_ids = examples.clean
    n_words = len(sentences.vocabulary)
    if not len(examples.toxic) or not len(clean_ids):
        return Landmarks([]), np.empty(0), -1.0, np.zeros(n_words)

    vocabulary = pa.concat_arrays([sentences.vocabulary, examples.disguised])
    clean_counts = np.bincount(sentences.words_of(clean_ids), None, len(vocabulary))
    landmark_strings = _select_new_landmarks(
        vocabulary, examples.typical, [], n_landmarks // 2
    )
    kernel = Landmarks(landmark_strings).kernel(vocabulary)
    negative_ids = np.random.default_rng(0).permutation(clean_ids)[:clean_per_fit]
    for round_number in range(1, _TRAINING_ROUNDS + 1):
        # Treat each obfuscated variant as a one-word toxic sentence.
        train_ids = np.append(examples.toxic, negative_ids)
        variant_ids = np.arange(n_words, len(vocabulary))
        word_ids = np.append(variant_ids, sentences.words_of(train_ids))
        sizes = np.append(
            np.ones_like(variant_ids), np.diff(sentences.offsets)[train_ids]
        )
        signed_labels = np.repeat(
            [1.0, -1.0], [len(sizes) - len(negative_ids), len(negative_ids)]
        )
        landmarks = Landmarks(landmark_strings)
        whitening = landmarks.whitening()
        coefficients = fit_svm(
            _nystrom_features(kernel, word_ids, sizes, whitening), signed_labels, cost
        )
        weights = whitening @ coefficients[:-1]
        word_scores = kernel.times(weights)
        if round_number < _TRAINING_ROUNDS:
            margin_violations = (
                sentences.sums(word_scores)[clean_ids] + coefficients[-1] + 1
            )
            negative_ids = np.union1d(
                negative_ids,
                clean_ids[_top_positive_indices(margin_violations, clean_per_fit)],
            )
            false_positive_scores = word_scores * np.log1p(clean_counts)
            n_new = n_landmarks // (2 * (_TRAINING_ROUNDS - 1))
            new_strings = _select_new_landmarks(
                vocabulary, false_positive_scores, landmark_strings, n_new
            )
            kernel = kernel.beside(Landmarks(new_strings).kernel(vocabulary))
            landmark_strings = landmark_strings + new_strings
    return landmarks, weights, float(coefficients[-1]), word_scores


def _select_new_landmarks(
    words: pa.Array, scores: np.ndarray, existing: list[str], n: int
) -> list[str]:
    """Return up to ``n`` new landmarks, taken as substrings of the top-scoring marked words."""
    substrings = dict.fromkeys(existing)
    for word in map(
        marked, words.take(_top_positive_indices(scores, len(existing) + n)).to_pylist()
    ):
        starts = range(max(len(word) - _LANDMARK_LENGTH, 0) + 1)
        substrings |= dict.fromkeys(
            word[start : start + _LANDMARK_LENGTH] for start in starts
        )
    return list(substrings)[len(existing) : len(existing) + n]


def _obfuscate_insults(insults: pa.Array, variants_per_insult: int) -> pa.Array:
    """Generate variants of the insults with one or two letters inserted, for data augmentation."""
    rng = random.Random(0)

    def insert_letters(word: str, n_letters: int) -> str:
        for letter in rng.choices(string.ascii_lowercase, k=n_letters):
            position = rng.randrange(1, max(len(word), 2))
            word = word[:position] + letter + word[position:]
        return word

    variants = [
        insert_letters(word, 2 - i % 2)
        for word in insults.to_pylist()
        for i in range(variants_per_insult)
    ]
    return pa.array(variants, insults.type)


def _top_positive_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest positive values."""
    indices = np.argsort(-values, kind="stable")[:n]
    return indices[values[indices] > 0]


def _nystrom_features(
    kernel: SparseKernel, word_ids: np.ndarray, sizes: np.ndarray, whitening: np.ndarray
) -> np.ndarray:
    """Return Nystroem features for sentences of the given ``sizes``, plus a constant bias column."""
    features = np.ones((len(sizes), whitening.shape[1] + 1))
    offsets = sizes_to_offsets(sizes)
    for rows in chunk_ranges(np.ones_like(sizes), 512):
        chunk_word_ids = word_ids[offsets[rows.start] : offsets[rows.stop]]
        features[rows, :-1] = kernel.sums(chunk_word_ids, sizes[rows]) @ whitening
    return features
