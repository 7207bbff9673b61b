"""Word tokenization and n-gram hashing for a slice of texts within a task.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from draftlens.llm import ragged

SLICE_BYTES = 1 << 20
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_text_slices(
    texts: ragged.ArrowColumn, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each to bound a task's working memory.

    Unused memory is released at the end, since a reused worker would otherwise retain each
    operator's peak allocation.
    """
    yield from ragged.slice_by_weight(
        np.asarray(pc.binary_length(texts).fill_null(0)), slice_bytes
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and the byte length of each text."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words, in order, and the count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), np.asarray(
        pc.list_value_length(word_lists).fill_null(0), np.int64
    )


def hash_words(words: pa.Array, n_hashes: int = 1) -> np.ndarray:
    """Return ``n_hashes`` (1 or 2) rows of independent 64-bit hashes. Each distinct word is hashed once."""
    encoded = words.dictionary_encode()
    vocabulary = np.asarray(encoded.dictionary.cast(pa.large_binary()))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8"
    ).reshape(-1, 2)
    return digests.T[:n_hashes].take(np.asarray(encoded.indices), axis=1)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash for each n-gram given by ``starts`` and ``lengths``, in O(1) per n-gram."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_RATIO, -1, 1 << 64), np.uint64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
