"""Test corpus queries on stored tables against reference SQL, plain Python or held-out rows."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clicksieve.llm import queries, queries_sql
from clicksieve.storage.scratch import scratch_scope
from tests.compare import assert_same_rows, collect_rows, tuples
from tests.llm.corpus import split_words, tokenizer_path
from tests.llm.test_language_model import tokens
from tests.llm.test_personal_data import find_spans_with_regex
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_sharding import assert_shards_follow_curve
from tests.llm.test_whitening import reference_whitening

QUERIES_WITH_SQL = [
    "near_duplicates",
    "nearest_vectors",
    "repeated_lines",
    "repeated_passages",
]
QUERIES_WITHOUT_SQL = [
    "hilbert_shards",
    "language_model_scores",
    "toxicity_scores",
    "personal_data_spans",
    "quality_verdicts",
    "source_mix",
    "token_round_trip",
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Run the queries concurrently, since Spark planning dominates the runtime of small queries."""

    def run_query(name):
        with scratch_scope(spark):
            return collect_rows(getattr(queries, name)(spark, data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = (
            conn.sql(getattr(queries_sql, name.upper())).to_arrow_table().to_pylist()
        )
    assert expected
    assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_has_one_row_per_document(result_of, texts, name):
    assert sorted(row["doc_id"] for row in result_of(name)) == sorted(texts)


def test_personal_data_spans(result_of, texts):
    for row in result_of("personal_data_spans"):
        spans = find_spans_with_regex(texts[row["doc_id"]])
        serialized, counts = [":".join(map(str, span)) for span in spans], Counter(
            s[0] for s in spans
        )
        assert row["base_sha256"] == digest(",".join(serialized))
        assert all(
            row[f"n_{kind}"] == counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized) <= set(row["spans"].split(","))


def test_quality_verdicts(result_of, texts, labels):
    for row in result_of("quality_verdicts"):
        doc_id, *counts, base_failed, passed = row.values()
        assert tuple(counts) == reference_quality_counts(texts[doc_id])
        assert base_failed == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        if (quality_label := labels.get(doc_id, {}).get("quality")) is not None:
            assert passed == (quality_label and not base_failed)


def test_toxicity_scores_on_held_out_labels(result_of, labels):
    rows = result_of("toxicity_scores")
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 4) == 2) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    scores = {row["doc_id"]: row["score"] for row in rows if row["held_out"]}
    toxic_scores, clean_scores = (
        np.array(
            [
                scores[i]
                for i in scores.keys() & labels.keys()
                if labels[i]["toxic"] == label
            ]
        )
        for label in (1, 0)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 >= 0.8
    assert (toxic_scores >= 0.3).mean() >= 0.6 and (clean_scores >= 0.3).mean() <= 0.03


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(result_of, texts):
    train_texts = (
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    rows = result_of("language_model_scores")
    for row in rows:
        token_counts = np.array(
            [counts[token] for token in tokens(texts[row["doc_id"]])]
        )
        baseline = np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(token_counts > 0),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(baseline, rel=1e-10),
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_token_round_trip(result_of, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    for row in result_of("token_round_trip"):
        text = texts[row["doc_id"]]
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(row.values())[1:] == [
            len(ids),
            digest(",".join(map(str, ids))),
            digest(text),
        ]


def test_source_mix(result_of, texts):
    rows = result_of("source_mix")
    assert all(row["size"] == len(split_words(texts[row["doc_id"]])) for row in rows)
    sources = sorted(
        {row["source"] for row in rows}, key=lambda name: (name is None, name)
    )
    targets, targets_per_weight = [], []
    for i, source in enumerate(sources):
        source_rows = [row for row in rows if row["source"] == source]
        ((size, target),) = {(row["source_size"], row["target"]) for row in source_rows}
        assert size == sum(row["size"] for row in source_rows) and target <= 3 * size
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) < max(
            row["size"] for row in source_rows
        )
        targets.append(target)
        targets_per_weight += [target / (i % 3 + 1)] * (target < 3 * size)
    assert sum(targets) == pytest.approx(sum(row["size"] for row in rows))
    assert min(targets_per_weight) == pytest.approx(max(targets_per_weight))


def test_hilbert_shards(result_of, texts):
    rows = result_of("hilbert_shards")
    for row in rows:
        content = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
    assert_shards_follow_curve(rows, 8, "bytes")
    assert {(row["law"], row["shard"]) for row in rows} == {
        ("bytes", n) for n in range(8)
    }


def test_whitened_embeddings(spark, data_dir):
    input_rows = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    )
    embeddings = {
        row["vec_id"]: np.array(row["embedding"], float) for row in input_rows
    }
    embeddings = {
        vec_id: vector
        for vec_id, vector in embeddings.items()
        if np.isfinite(vector).all()
    }
    quantized = (
        np.floor(64 * np.array(list(embeddings.values()))).astype(int) + 1_000_000
    )
    coordinates, variance_ratios, deviations = reference_whitening(quantized, 16)

    rows = tuples(queries.whitened_embeddings(spark, data_dir))
    n_distinct = len(np.unique(quantized, axis=0))
    assert [row[:4] for row in rows] == [
        (vec_id, component, n_distinct, deviation)
        for vec_id, deviation in zip(embeddings, deviations, strict=True)
        for component in range(1, 17)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, -1, 16
    )
    assert np.allclose(whitened, coordinates, atol=1e-9) and np.allclose(
        explained, variance_ratios
    )
    assert len(np.unique(errors)) == 1 and errors.max() < 1e-12
