import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from clicksieve.llm import language_model
from clicksieve.llm.language_model import score_texts, train_and_score, train_model
from tests.compare import tuples
from tests.llm.corpus import (
    documents,
    generate_words,
    split_words,
    with_conflicting_columns,
)

END_TOKEN = ""
WORDS_BY_CLASS = [
    [f"{pos_tag}{i}" for i in range(12)] for pos_tag in ("det", "noun", "verb")
]


def generate_clauses(rng: random.Random, n_clauses: int) -> list[str]:
    return [rng.choice(words) for _ in range(n_clauses) for words in WORDS_BY_CLASS]


def tokens(text):
    return [*split_words((text or "").encode().lower().decode()), END_TOKEN]


def get_word_classes(model, words):
    stored = {
        bytes(row["word"]).decode(): row["class"] for row in model.vocabulary.collect()
    }
    encoded = pa.array([word.encode() for word in words], pa.large_binary())
    defaults = model.lexicon.look_up(encoded)[0].tolist()
    return {
        word: stored.get(word, default)
        for word, default in zip(words, defaults, strict=True)
    }


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    texts = [generate_clauses(rng, 10) + generate_words(rng, n % 3) for n in range(300)]
    return [
        *map(" ".join, texts),
        None,
        "",
        "DET1 É é " + "long" * 30,
        "DET1 É é " + "long" * 30,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    df = documents(spark, enumerate(training))
    return train_model(
        df, n_classes=8, clustered_words=36, smoothing=0.5, head_words=50
    )


def test_scores_match_reference_implementation(spark, training, model):
    texts = [
        *training[-40:],
        "never seen det1",
        " ".join(generate_clauses(random.Random(1), 50_000)),
    ]
    counts = Counter(token for text in training for token in tokens(text))
    classes = get_word_classes(model, list({*counts, "never", "seen"}))
    bigrams = Counter(
        pairwise(
            [
                classes[END_TOKEN],
                *(classes[word] for text in training for word in tokens(text)),
            ]
        )
    )
    totals = Counter(classes[token] for token in counts.elements())
    vocab_sizes = Counter(classes[token] for token in counts) + Counter(range(1, 8))

    def reference_scores(text):
        doc_tokens = tokens(text)
        unigram_score = sum(
            math.log10(
                (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for word in doc_tokens
        )
        score = sum(
            math.log10(
                (bigrams[classes[prev], classes[word]] + 0.5)
                / (totals[classes[prev]] + 0.5 * 8)
            )
            + math.log10(
                (counts[word] + 0.5)
                / (totals[classes[word]] + 0.5 * vocab_sizes[classes[word]])
            )
            for prev, word in pairwise([END_TOKEN, *doc_tokens])
        )
        n_known = sum(word in counts for word in doc_tokens)
        return (
            len(doc_tokens),
            n_known,
            unigram_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    actual = tuples(score_texts(documents(spark, enumerate(texts)), model))
    assert actual == [
        pytest.approx((i, *reference_scores(text)), rel=1e-9)
        for i, text in enumerate(texts)
    ]
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))


def test_train_and_score_matches_separate_training_and_scoring(spark, training, model):
    held_out = [(None, "never seen det1"), (None, None), *[(-1, training[2])] * 2]
    df = with_conflicting_columns(
        documents(spark, [*enumerate(training), *held_out]), "is_training"
    )
    options = {
        "n_classes": 8,
        "clustered_words": 36,
        "smoothing": 0.5,
        "head_words": 50,
    }
    trained_model, scores_df = train_and_score(df, col("doc_id") >= 0, **options)
    expected_df = score_texts(df, model)
    actual, expected = (
        tuples(result_df.fillna({"doc_id": -2}))
        for result_df in (scores_df, expected_df)
    )
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]
    assert (trained_model.n_tokens, trained_model.n_types) == (
        model.n_tokens,
        model.n_types,
    )


def test_exchange_clustering_separates_parts_of_speech(model):
    det, noun, verb = (
        set(get_word_classes(model, words).values()) for words in WORDS_BY_CLASS
    )
    assert not (det & noun or noun & verb or det & verb)


@pytest.mark.parametrize("head_words", [36, 1000], ids=["joined", "sent to the tasks"])
def test_rare_words_with_same_suffix_are_classified_by_context(
    spark, training, head_words
):
    as_noun = "det{0} {1} verb{0}".format
    as_verb = "det{0} noun{0} {1}".format
    rare_texts = [
        text
        for n in range(6)
        for text in (as_noun(n, "ceiling"), as_verb(n, "singing"))
    ]
    df = documents(spark, enumerate(training + rare_texts))
    model = train_model(df, n_classes=8, clustered_words=36, head_words=head_words)
    texts = [
        template(7, word)
        for template in (as_noun, as_verb)
        for word in ("ceiling", "singing")
    ]
    actual = tuples(
        score_texts(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    noun_score, wrong_noun_score, wrong_verb_score, verb_score = (
        score for _, score in actual
    )
    assert noun_score > wrong_noun_score + 1 and verb_score > wrong_verb_score + 1


def test_rare_words_are_assigned_maximum_likelihood_class(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, range(1, 41), k=n % 20)) for n in range(60)]
    df = documents(spark, enumerate(texts)).repartition(3)
    model = train_model(df, n_classes=5, clustered_words=4, rounds=2, head_words=4)
    token_stream = [END_TOKEN, *(token for text in texts for token in tokens(text))]
    vocab = sorted(set(token_stream))
    classes, counts = model.lexicon.look_up(
        pa.array(map(str.encode, vocab), pa.large_binary())
    )
    initial = dict(zip(vocab, classes.tolist(), strict=True))
    final = get_word_classes(model, vocab)

    def log_likelihood(word_classes):
        class_sequence = [word_classes[token] for token in token_stream]
        bigrams = Counter(pairwise(class_sequence))
        totals = Counter(class_sequence[1:])
        return sum(
            n * math.log(n / totals[a] / totals[b]) for (a, b), n in bigrams.items()
        )

    assert final != initial
    for word, count in zip(vocab, counts, strict=True):
        candidates = [initial[word]] if count or word == END_TOKEN else range(1, 5)
        scores = {
            class_id: log_likelihood(initial | {word: class_id})
            for class_id in candidates
        }
        assert scores[final[word]] == pytest.approx(max(scores.values()), abs=1e-8)


def test_word_order_affects_score_of_unseen_text(spark, model):
    words = generate_clauses(random.Random(2), 100)
    df = documents(spark, [(0, " ".join(words)), (1, " ".join(words[::-1]))])
    forward, backward = tuples(
        score_texts(df, model), "doc_id", "unigram_score", "score"
    )
    assert backward[2] < backward[1] == pytest.approx(forward[1])
    assert forward[2] > forward[1] + 0.8 * 300 * math.log10(3)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(None, None), (1, ""), (2, "É unseen"), (2, "É unseen")]
    df = with_conflicting_columns(documents(spark, rows), "row", "score", "word")
    actual = tuples(score_texts(df, model))
    assert [row[:3] for row in actual] == [
        (None, 1, 1),
        (1, 1, 1),
        (2, 3, 2),
        (2, 3, 2),
    ]
    assert actual[0][1:] == actual[1][1:] and actual[2] == actual[3]
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_model(documents(spark, []), n_classes=10, rounds=1)
    actual = tuples(score_texts(documents(spark, [(1, "a b")]), model))
    assert actual == [pytest.approx((1, 3, 0, 0.0, -3.0, 10.0))]


def test_frequent_words_are_clustered_regardless_of_length(spark, monkeypatch):
    def count_bigrams_spy(texts, units, n_units):
        clustered.extend(units.words.to_pylist())
        return count_bigrams(texts, units, n_units)

    clustered = []
    count_bigrams = language_model._count_bigrams
    long_word = "long" * 100
    monkeypatch.setattr(language_model, "_count_bigrams", count_bigrams_spy)
    df = documents(
        spark, [(n, f"{long_word} a {long_word} b {long_word} a") for n in range(3)]
    )
    scores_df = score_texts(df, train_model(df, n_classes=3, clustered_words=2))
    assert clustered == [long_word.encode(), b"a"] and set(
        tuples(scores_df, "n_known")
    ) == {(7,)}


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    row_chunks = language_model.row_chunks
    rows_sent, oversized_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def row_chunks_spy(batches, *args):
        for batch in batches:
            rows_sent.add(len(batch))
            oversized_batches.add(int(batch.nbytes > 5 << 20))
            yield from row_chunks([batch], *args)

    monkeypatch.setattr(language_model, "row_chunks", row_chunks_spy)
    text_col = repeat(lit("long" * 25 + " "), 1000).alias("text")
    original_limit = spark.conf.get(conf_key)
    df = spark.range(120, numPartitions=1).select(col("id").alias("doc_id"), text_col)
    model, scores_df = train_and_score(df, lit(True), n_classes=2, rounds=0)
    for result_df in (scores_df, score_texts(df, model)):
        assert tuples(result_df, "n_tokens", "n_known") == [(1001, 1001)] * 120
    assert (rows_sent.value, oversized_batches.value) == (5 * 120, 0)
    assert spark.conf.get(conf_key) == original_limit
