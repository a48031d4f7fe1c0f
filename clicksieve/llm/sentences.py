"""Split texts into per-sentence word sets and infer weak sentence labels from text-level labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.batches import (
    WordBuffer,
    to_code_points,
    offsets_to_segment_ids,
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    mix_hashes,
)

# Lengths of the word prefixes (stems) considered as toxicity cues.
_STEM_LENGTHS = (4, 5, 6, 7, 9, 12)
_MIN_CUE_PRECISION = 0.6
_MIN_CUE_EVIDENCE = 0.5
# Multiplier applied to a toxic text's weight each time a selected cue covers it.
_EXPLAINED_THRESHOLD = 0.5
_MINHASH_BANDS = 6


@dataclass(frozen=True)
class Sentences:
    """The distinct ``words`` of each sentence, stored as indices into ``vocabulary``. ``offsets``
    delimits the words of each sentence, and ``bounds`` delimits the sentences of each text.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, max_words: int, insults: pa.Array | None = None
    ) -> Sentences:
        """Split texts after ``.``, ``!`` or ``?``, lowercase the words and strip non-letters.

        Longer sentences are split every ``max_words`` words. A bigram whose prefix and suffix match
        one of the ``insults`` is added as an extra token, with a space between its two words.
        """
        words = WordBuffer.of(texts)
        raw_vocab, raw_ids = words.encode()
        lowered = pc.utf8_lower(raw_vocab.cast(pa.large_string()))
        normalized = pc.replace_substring_regex(
            lowered, r"\PL+", ""
        ).dictionary_encode()

        is_start = np.append(
            True, np.isin(words.data[words.starts[1:] - 2], list(b".!?"))
        )
        is_start[words.bounds] = True
        starts = np.flatnonzero(is_start)
        is_start[:-1] = (
            np.arange(len(raw_ids)) - starts[offsets_to_segment_ids(starts)]
        ) % max_words == 0
        starts = np.flatnonzero(is_start)
        vocabulary = normalized.dictionary
        tokens = normalized.indices.to_numpy()[raw_ids]
        sentence_ids = offsets_to_segment_ids(starts)
        if insults is not None:
            positions, bigrams = _find_split_insult_candidates(
                vocabulary, tokens, words.bounds, insults
            )
            tokens = np.append(tokens, bigrams.indices.to_numpy() + len(vocabulary))
            vocabulary = pa.concat_arrays([vocabulary, bigrams.dictionary])
            sentence_ids = np.append(sentence_ids, sentence_ids[positions])
        pairs = np.sort(sentence_ids << 32 | tokens)
        pairs = pairs[find_run_starts(pairs)]
        offsets = np.append(find_run_starts(pairs >> 32), len(pairs))
        bounds = np.searchsorted(starts, words.bounds)
        return cls(vocabulary, pairs.astype(np.int32), offsets, bounds)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary id, over the words of each sentence."""
        return np.add.reduceat(word_values[self.words], self.offsets[:-1])

    def words_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word ids of the given sentences."""
        return self.words[
            concat_ranges(
                self.offsets[sentence_ids], np.diff(self.offsets)[sentence_ids]
            )
        ]


def label_sentences(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return toxic sentence ids, clean sentence ids and a cue word mask, given text-level labels.

    A sentence in a toxic text is labelled toxic if it contains a cue or is the text's only
    sentence. Otherwise it is left unlabelled.
    """
    text_ids = offsets_to_segment_ids(sentences.bounds)
    is_cue = _find_cue_words(sentences, is_toxic)
    inherits_label = (np.diff(sentences.bounds) == 1)[text_ids] | (
        sentences.sums(is_cue) > 0
    )
    return (
        np.flatnonzero(is_toxic[text_ids] & inherits_label),
        np.flatnonzero(~is_toxic[text_ids]),
        is_cue,
    )


def _find_split_insult_candidates(
    vocabulary: pa.Array, tokens: np.ndarray, bounds: np.ndarray, insults: pa.Array
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the positions and strings of within-text bigrams that match an insult's affix key.

    The affix key consists of the first two and last two letters.
    """

    def extract_affixes(words: pa.Array) -> np.ndarray:
        code_points, offsets = to_code_points(
            f"\0{word}\0\0" for word in words.to_numpy(False)
        )
        indices = offsets[:-1] + 1, offsets[:-1] + 2, offsets[1:] - 4, offsets[1:] - 3
        return code_points[np.stack(indices)].astype(np.uint16)

    def pack_keys(affixes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.transpose(affixes)).view(np.uint64).ravel()

    (first, second, second_last, last), left, right = (
        extract_affixes(vocabulary),
        tokens[:-1],
        tokens[1:],
    )
    # For a single-letter word, take the missing letter from the other word in the bigram.
    second = np.where(second[left], second[left], first[right])
    second_last = np.where(second_last[right], second_last[right], last[left])
    bigram_keys = pack_keys([first[left], second, second_last, last[right]])
    positions = np.flatnonzero(
        pc.is_in(bigram_keys, pa.array(pack_keys(extract_affixes(insults))))
    )
    positions = positions[~np.isin(positions + 1, bounds)]
    word_pairs = vocabulary.take(left[positions]), vocabulary.take(right[positions])
    space = pa.scalar(" ", vocabulary.type)
    return (
        positions,
        pc.binary_join_element_wise(*word_pairs, space).dictionary_encode(),
    )


def _find_cue_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a vocabulary mask of the words that start with a stem predictive of toxicity.

    A candidate stem must occur mostly in toxic texts. It becomes a cue if its log-likelihood ratio
    against the base rate is high enough. Rarer stems are selected greedily: each one down-weights
    the texts it covers, so that other words in those texts are not selected spuriously.
    """
    text_ids = offsets_to_segment_ids(sentences.offsets[sentences.bounds])
    is_original = ~_is_near_duplicate(sentences)[text_ids]
    text_ids = text_ids[is_original]
    words = sentences.words[is_original]
    base_rate = (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    padded = pc.utf8_rpad(sentences.vocabulary, max(_STEM_LENGTHS))
    cues = []
    word_stems = []
    stem_ids = []
    stem_text_ids = []
    evidence = []
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(padded, 0, stem_length).dictionary_encode()
        word_stems.append(
            prefixes.indices.to_numpy().astype(np.int64) + len(word_stems) * len(padded)
        )
        pairs, counts = np.unique(
            word_stems[-1][words] << 32 | text_ids, return_counts=True
        )
        pair_stems = pairs >> 32
        pair_texts = pairs.astype(np.int32)
        n_total = np.bincount(pair_stems)
        n_toxic = np.bincount(pair_stems, is_toxic[pair_texts])
        precision = n_toxic / (n_total + 1)
        candidates = np.flatnonzero(
            precision >= max(_MIN_CUE_PRECISION, (1 + base_rate) / 2)
        )
        n_pos = n_toxic[candidates]
        n_neg = (n_total - n_toxic)[candidates]
        rate = precision[candidates]
        llr = n_pos * np.log(rate / base_rate) + n_neg * np.log(
            (1 - rate) / (1 - base_rate)
        )
        cues += candidates[llr > np.log(len(padded) + 1)].tolist()
        is_support = is_toxic[pair_texts] & np.isin(pair_stems, candidates)
        stem_ids.append(pair_stems[is_support])
        stem_text_ids.append(pair_texts[is_support])
        evidence.append(
            np.log1p(np.minimum(counts[is_support], 4))
            * precision[pair_stems[is_support]] ** 2
        )

    cues += _select_stems_greedily(
        *map(np.concatenate, (stem_ids, stem_text_ids, evidence)), len(is_toxic)
    )
    return np.isin(word_stems, cues).any(axis=0)


def _select_stems_greedily(
    stem_ids: np.ndarray, text_ids: np.ndarray, evidence: np.ndarray, n_texts: int
) -> list[int]:
    """Greedily select stems by their weighted ``evidence`` over the texts that contain them."""
    unique_stems, stem_idx = np.unique(stem_ids, return_inverse=True)
    text_weights, selected = np.ones(n_texts), []
    while True:
        gains = np.bincount(stem_idx, evidence * text_weights[text_ids], 1)
        if gains.max() < _MIN_CUE_EVIDENCE:
            return selected
        is_best_stem = stem_idx == gains.argmax()
        selected.append(unique_stems[gains.argmax()])
        text_weights[text_ids[is_best_stem]] *= _EXPLAINED_THRESHOLD
        evidence = np.where(is_best_stem, 0, evidence)


def _is_near_duplicate(sentences: Sentences) -> np.ndarray:
    """Flag texts that share a MinHash band with an earlier text and so add no new evidence."""
    offsets = sentences.offsets[sentences.bounds]
    non_empty = np.flatnonzero(np.diff(offsets))
    padded = np.append(sentences.words, [0, 0]).astype(np.uint64)
    hashes = hash_ngrams(padded, np.arange(len(sentences.words)), 3)
    is_duplicate = np.zeros(len(offsets) - 1, bool)
    for _ in range(_MINHASH_BANDS):
        other_hashes = mix_hashes(hashes)
        hashes = mix_hashes(other_hashes)
        band = sum(
            np.minimum.reduceat(h, offsets[non_empty]) for h in (hashes, other_hashes)
        )
        is_duplicate[np.delete(non_empty, np.unique(band, return_index=True)[1])] = True
    return is_duplicate
