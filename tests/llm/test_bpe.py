import random

import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from clicksieve.llm import bpe
from tests.builders import make_df
from tests.compare import tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path()


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary.from_file(path)


def assert_matches_reference_tokenizer(spark, path, texts):
    reference = Tokenizer.from_file(str(path))
    actual_df = bpe.round_trip(
        documents(spark, enumerate(texts)), bpe.Vocabulary.from_file(path)
    )
    for (_, _, ids, decoded), text in zip(tuples(actual_df), texts, strict=True):
        assert (ids, decoded) == (
            reference.encode(text, add_special_tokens=False).ids,
            text,
        )


def test_token_ids_match_reference_tokenizer(spark, path):
    rng = random.Random(0)
    fragments = [*"   \n\n\t\r\x0b\x1c\x85\xa0\0aeA1٣²!'<é中😀"]
    fragments += map(chr, [0x2003, 0x3000, 0x200B, 0x0C5C, 0x11DE0])
    fragments += [
        "'s",
        "'ll",
        "'S",
        "the",
        "ing",
        "000",
        "....",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [
        generate_text(1, 50_000, 12),
        "a" * 100_001,
        "".join(rng.choices("etaoin", k=100_000)),
    ]
    assert_matches_reference_tokenizer(spark, path, texts)


def test_unicode_pre_tokenization_matches_reference_tokenizer(spark, path):
    # A trailing "'s" is a separate token only after a letter, a number or whitespace.
    samples = [
        chr(code_point) + "'s"
        for code_point in [*range(0xD800), *range(0xF900, 0x40000)]
    ]
    assert_matches_reference_tokenizer(
        spark, path, ["".join(samples[i::200]) for i in range(200)]
    )


def test_does_not_emit_tokens_unreachable_by_merges(spark, tmp_path):
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("a", "a"),
        ("aa", "a"),
        ("aa", "aa"),
    ]
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(str(tmp_path / "small.json"))
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabc", k=12)) for _ in range(500)]
    assert_matches_reference_tokenizer(spark, tmp_path / "small.json", texts)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path, vocabulary):
    rng = random.Random(2)
    reference = Tokenizer.from_file(str(path))
    id_lists = [
        [rng.randrange(limit) for _ in range(8)]
        for limit in [256, 50_257, 60_000] * 100
    ]
    df = make_df(
        spark, "n int, ids array<int>", enumerate([*id_lists, [], None, [None, -1]])
    )
    expected = [
        *(reference.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
        "",
    ]
    assert tuples(bpe.decode(df, vocabulary), "n", "decoded") == list(
        enumerate(expected)
    )


def test_encode_handles_edge_case_rows_and_column_collisions(spark, vocabulary):
    df = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), (2, "!"), (2, "!")]), "ids"
    )
    actual = tuples(bpe.encode(df, vocabulary), "doc_id", "ids")
    assert actual == [(None, []), (1, []), (2, [0]), (2, [0])]
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_rejects_non_byte_level_tokenizers(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(path.with_name("word_bpe_49k.json"))
