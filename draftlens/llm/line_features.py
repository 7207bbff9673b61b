"""Extract per-line features from a batch of texts. No feature depends on a language or a word list."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlens.llm import ragged
from draftlens.llm.words import hash_ngrams, hash_words, mix64, split_words, text_bytes

_OTHER_LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(7)
_KIND_OF_BYTE = np.where(np.arange(256) < 128, _SYMBOL, _OTHER_LETTER).astype(np.uint8)
_KIND_OF_BYTE[list(string.ascii_lowercase.encode())] = _OTHER_LETTER
_KIND_OF_BYTE[list(string.ascii_uppercase.encode())] = _CAPITAL
_KIND_OF_BYTE[list(string.digits.encode())] = _DIGIT
_KIND_OF_BYTE[list(string.whitespace.encode())] = _SPACE
_KIND_OF_BYTE[list(b".!?")] = _STOP
_KIND_OF_BYTE[list(b",;:'\"()-")] = _PAUSE
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

FEATURE_COUNT = 19


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the trimmed, non-blank lines and their count per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = np.asarray(pc.binary_length(lines)) > 0
    text_idx = ragged.row_indices(np.asarray(pc.list_value_length(line_lists)))
    return lines.filter(is_nonempty), np.bincount(
        text_idx[is_nonempty], minlength=len(texts)
    )


def line_features(lines: pa.Array, lines_per_text: np.ndarray) -> np.ndarray:
    """Compute ``FEATURE_COUNT`` features, scaled to roughly unit range, for each line from ``split_lines``."""
    if not len(lines):
        return np.zeros((0, FEATURE_COUNT), np.float32)
    features = [
        *_character_features(lines),
        *_word_features(lines, ragged.row_indices(lines_per_text)),
    ]
    return np.column_stack(features).astype(np.float32)


def add_neighbour_features(
    features: np.ndarray, lines_per_text: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features, plus flags for a text's first, last and only line.

    At a text boundary, the missing neighbour is padded with the line's own features.
    """
    line_idx = np.arange(len(features))
    is_first = ragged.concat_ranges(0, lines_per_text) == 0
    is_last = np.roll(is_first, -1)
    prev_features = features[line_idx - ~is_first]
    next_features = features[line_idx + ~is_last]
    return np.column_stack(
        (features, prev_features, next_features, is_first, is_last, is_first & is_last)
    )


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute line length, character class ratios, and flags for a leading capital and terminal punctuation."""
    data, sizes = text_bytes(lines)
    classes = _KIND_OF_BYTE[data]
    offsets = ragged.offsets(sizes)
    n_classes = _SYMBOL + 1
    counts = np.bincount(
        ragged.row_indices(sizes) * n_classes + classes,
        minlength=len(sizes) * n_classes,
    )
    ratios = np.sqrt(counts.reshape(-1, n_classes).T / sizes)
    return [
        np.log(sizes) / 4,
        *(2 * ratios),
        classes[offsets[:-1]] == _CAPITAL,
        classes[offsets[1:] - 1] == _STOP,
    ]


def _word_features(lines: pa.Array, text_idx: np.ndarray) -> list[np.ndarray]:
    """Compute features for word count, word length, and repetition within each line and its text."""
    words, n_words = split_words(lines)
    hashes = hash_words(words)[0]
    line_idx = ragged.row_indices(n_words)
    lengths = np.asarray(pc.binary_length(words))

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, len(n_words)) / n_words

    remaining_words = n_words[line_idx] - ragged.concat_ranges(0, n_words)
    ngram_hashes = hash_ngrams(
        hashes, np.arange(len(hashes)), np.minimum(remaining_words, _PHRASE_WORDS)
    )
    words_in_text = np.bincount(text_idx, n_words)[text_idx]
    return [
        np.log(n_words) / 4,
        1 / np.sqrt(n_words),
        4 / np.sqrt(words_in_text),
        n_words / words_in_text,
        np.log(mean_per_line(lengths)),
        2 * mean_per_line(lengths <= _SHORT_WORD_BYTES),
        2 * np.sqrt(mean_per_line(~ragged.run_starts(line_idx, hashes))),
        2 * mean_per_line(_is_repeated(hashes, line_idx)),
        2 * mean_per_line(_is_repeated(ngram_hashes, text_idx[line_idx])),
    ]


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return whether each hash occurs more than once within its group."""
    codes = np.asarray(
        pa.array(mix64(hashes + group_ids.astype(np.uint64)))
        .dictionary_encode()
        .indices
    )
    return np.bincount(codes)[codes] > 1
