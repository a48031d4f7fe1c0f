"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence matches the BPE output if and only if every adjacent pair is *compatible*: BPE
encodes their concatenated bytes as those same two tokens. Each prefix of a text therefore has one
possible last token. An Aho-Corasick automaton lists the tokens that are suffixes of the prefix, the
compatibility check selects the right one, and its length is the backpointer to the previous token.
No merges are applied, so runtime is linear even for a million-character word. There is no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clicksieve.llm.batches import (
    CHUNK_BYTES,
    BoundedCache,
    buffers_to_strings,
    chunk_ranges,
    is_space,
    sizes_to_offsets,
    strings_to_buffers,
    iter_text_chunks,
)
from clicksieve.llm.columns import text_or_empty

# The byte-level pre-tokenizer regex, with placeholders for the letter and number classes.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers assigned after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_UNICODE_RANGES = """
    0558 058B 058C 088F 0C5C 0CDC 208F 209D-209F A7CE A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_NO_MERGE_RANK = 1 << 30
_MAX_CACHED_PAIRS = 500_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer.

    Attributes:
        spellings: The bytes of each token, indexed by id; empty for an unused id.
        added: Ids of added tokens, such as end-of-text, which are matched before pre-tokenization.
        ranks: The merge rank of each pair of token ids.
        origins: The ``(merge rank, left id, right id)`` of each token that BPE can produce.
            Single-byte tokens have rank -1.
    """

    spellings: list[bytes]
    added: dict[str, int] = field(default_factory=dict)
    ranks: dict[tuple[int, int], int] = field(default_factory=dict)
    origins: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a Hugging Face tokenizers JSON file. Executors do not need access to the file.

        Truncation and padding are ignored. Unsupported tokenizer types raise ``ValueError``.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(spec)
        token_to_id = spec["model"]["vocab"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        token_bytes = [b""] * (max([*token_to_id.values(), *added_tokens.values()]) + 1)
        for token, token_id in (token_to_id | added_tokens).items():
            token_bytes[token_id] = (
                token.encode()
                if token in added_tokens
                else token.translate(to_latin1).encode("latin-1")
            )

        origins = {
            token_id: (-1, token_id, token_id)
            for token, token_id in token_to_id.items()
            if len(token) == 1
        }
        if len(origins) != 256:
            raise ValueError("the vocabulary must hold every single byte")
        vocabulary = cls(token_bytes, added_tokens, origins=origins)
        seen_ids = set(origins)
        for rank, merge in enumerate(spec["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            (left, right), token_id = (
                token_to_id[part] for part in parts
            ), token_to_id["".join(parts)]
            if not {left, right} <= seen_ids:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            if (
                left in origins
                and right in origins
                and vocabulary.compatible(left, right)
            ):
                origins[token_id] = (rank, left, right)
            vocabulary.ranks.setdefault((left, right), rank)
            seen_ids.add(token_id)
        return vocabulary

    def compatible(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as those same tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any point, the two
        subtokens at the boundary could have merged before the merge that was just undone.
        """
        rank_limit = _NO_MERGE_RANK
        while self.ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text.

    Special tokens are never inserted, but are recognized when they appear in the text. Null or
    empty text produces no tokens. Document ids are not used.
    """

    @arrow_udf("array<int>")
    def encode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Encoder(vocabulary), iter_text_chunks(arrays))

    return documents_df.withColumn("ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of the tokens in ``ids``, including special tokens.

    Null lists, null ids and unknown ids decode to empty text. Invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for ids in arrays:
            for row_slice in chunk_ranges(_list_lengths(ids), CHUNK_BYTES // 4):
                yield decoder(ids[row_slice])

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` in one UDF, without serializing ids in between."""

    @arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for ids in map(_Encoder(vocabulary), iter_text_chunks(arrays)):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result = round_trip_udf(make_valid_utf8(text_or_empty()))
    return documents_df.withColumns(
        {"ids": result["ids"], "decoded": result["decoded"]}
    )


class _Encoder:
    """Encodes chunks of texts within one task, caching the token ids of each distinct word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._suffixes = ahocorasick.Automaton()
        for token_id in vocabulary.origins:
            token_bytes = vocabulary.spellings[token_id]
            self._suffixes.add_word(
                token_bytes.decode("latin-1"), (token_id, len(token_bytes))
            )
        self._suffixes.make_automaton()

        newer_ranges = regex.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
        )
        self._newer = regex.compile(f"[{newer_ranges}]")
        self._pieces = regex.compile(
            _PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}")
        )
        unicode16_classes = {
            category: rf"[\p{{{category}}}--[{newer_ranges}]]" for category in "LN"
        }
        self._pieces_beside_newer = regex.compile(
            _PRETOKENIZE_PATTERN.format(**unicode16_classes), regex.VERSION1
        )
        added_tokens = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        )
        self._starts_word = ~is_space(np.arange(256))
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ]
        ] = False

        self._pairs: dict[int, bool] = {}
        self._segments = BoundedCache(self._encode_segments)

    def __call__(self, texts: pa.Array) -> pa.Array:
        # The last whitespace before a word always starts a new pre-token, so splitting there is safe.
        data, offsets = strings_to_buffers(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[: max(len(data) - 1, 0)] = (
            is_space(data[:-1]) & self._starts_word[data[1:]]
        )
        split_mask[offsets - 1] = False
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        segments = buffers_to_strings(data, split_offsets).dictionary_encode()
        ids = self._segments(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(split_offsets.searchsorted(offsets)), ids.values
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for segment in segments.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            has_newer_unicode = not segment.isascii() and self._newer.search(segment)
            pattern = self._pieces_beside_newer if has_newer_unicode else self._pieces
            for i, part in enumerate(self._added.split(segment)):
                if i % 2:
                    ids.append(self._vocabulary.added[part])
                else:
                    for piece in pattern.findall(part):
                        ids += self._encode_piece(piece.encode().decode("latin-1"))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets, pa.array(ids, pa.int32()), type=_TOKEN_IDS_TYPE
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if len(self._pairs) > _MAX_CACHED_PAIRS:
            self._pairs.clear()
        pair_cache = self._pairs
        last_token_ids = []
        token_lengths = []
        for end, (token_id, length) in self._suffixes.iter(piece):
            if end < len(token_lengths):
                continue
            if length <= end:
                previous_id = last_token_ids[end - length]
                is_compatible = pair_cache.get(key := previous_id << 32 | token_id)
                if is_compatible is None:
                    is_compatible = pair_cache[key] = self._vocabulary.compatible(
                        previous_id, token_id
                    )
                if not is_compatible:
                    continue
            last_token_ids.append(token_id)
            token_lengths.append(length)

        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_token_ids[end])
            end -= token_lengths[end]
        return ids[::-1]


class _Decoder:
    """Decodes chunks of token id lists within one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._unknown = len(vocabulary.spellings)
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, offsets = strings_to_buffers(self._spellings.take(ids))
        texts = buffers_to_strings(
            data, offsets[sizes_to_offsets(_list_lengths(id_lists))]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens_supported = all(
        token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in spec["added_tokens"]
    )
    if not (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and added_tokens_supported
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
