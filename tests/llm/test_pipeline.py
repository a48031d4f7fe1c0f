from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicksieve.storage.scratch import materialize
from tests.builders import make_df
from tests.compare import collect_rows, tuples
from tests.llm.corpus import generate_text, tokenizer_path, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nabout the site\nterms of use\nall rights reserved"


def document(doc_id, text, source="a"):
    return doc_id, text, None, source, text and len(text) or None


# The low-quality text in these rows is synthetic test data.
ROWS = [
    document(1, generate_text(1, 200, 20) + FOOTER),
    document(2, generate_text(2, 200, 20) + FOOTER),
    document(3, generate_text(1, 200, 20) + FOOTER),
    document(4, generate_text(4, 200)),
    document(5, generate_text(4, 200) + " and more"),
    *[document(6, generate_text(6, 60), "b")] * 2,
    document(None, generate_text(7, 70), None),
    document(8, generate_text(8, 20_000, 30)),
    document(9, "buy now $$$ " * 50),
    document(10, None),
    document(11, ""),
]


@pytest.fixture(scope="module")
def after(spark):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, ROWS), "kept", "n_lines", "copy", "row", "ids"
    )
    columns, results = df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize(stage(spark, df, ""))
        results[name] = collect_rows(df)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_quality_rules_drop_low_quality_and_empty_texts(after):
    assert ids(after["quality_rules"]) == Counter([1, 2, 3, 4, 5, 6, 6, None, 8])


def test_line_dedup_removes_repeated_lines_and_drops_emptied_documents(after):
    texts = {row["doc_id"]: row["text"] for row in after["line_dedup"]}
    assert (
        texts[1].endswith(FOOTER)
        and texts[2] == generate_text(2, 200, 20)
        and 3 not in texts
    )
    assert all(row["n_chars"] == len(row["text"]) for row in after["line_dedup"])


def test_keeps_one_document_per_near_duplicate_cluster(after):
    assert ids(after["near_duplicates"]) == Counter([1, 2, 4, 6, None, 8])


def test_source_mix_upsamples_small_sources_and_preserves_other_columns(after):
    copies = ids(after["source_mix"])
    assert copies[6] == copies[None] == 3 and all(
        copies[doc_id] <= 1 for doc_id in (1, 2, 4, 8)
    )
    assert {(row["kept"], row["copy"]) for row in after["source_mix"]} == {
        ("kept", "copy")
    }


def test_token_ids_decode_to_mixed_texts(after):
    decoded = Tokenizer.from_file(str(tokenizer_path())).decode_batch(
        [row["ids"] for row in after["bpe_encoding"]]
    )
    assert sorted(decoded) == sorted(row["text"] for row in after["source_mix"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_empty_and_very_long_texts(spark, name, stage):
    rows = [
        document(1, None),
        document(2, ""),
        document(3, generate_text(3, 100_000, 20)),
    ]
    output_ids = ids(
        collect_rows(stage(spark, make_df(spark, SCHEMA, rows), "").select("doc_id"))
    )
    assert output_ids == Counter([3] if name == "source_mix" else [1, 2, 3])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
