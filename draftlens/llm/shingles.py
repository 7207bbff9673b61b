"""Near-duplicate criteria and in-task comparison of a bounded tile of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlens.llm import ragged, setsketch
from draftlens.llm.components import merge_labels
from draftlens.llm.words import hash_ngrams, hash_words, split_words

_STANDARD_ERRORS = 5.5
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A pair is a candidate if its sketches match in any of the ``bands``. With the
    defaults, the false negative rate is 5e-6 at exactly 75% similarity and 5e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_registers: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError("Sizes must be positive, and the percentage at most 100.")

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate at which a candidate pair is worth verifying exactly."""
        threshold = self.percent / 100
        return (
            threshold
            - _STANDARD_ERRORS * (threshold * (1 - threshold) / self.registers) ** 0.5
            - 1 / self.registers
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text.

    Only ASCII letters are lowercased. A text with at least one word but fewer than ``width`` yields
    a single shingle.
    """
    words, n_words = split_words(pc.ascii_lower(texts))
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    text_idx = ragged.row_indices(counts)
    starts = ragged.concat_ranges(ragged.offsets(n_words)[:-1], counts)
    shingles = hash_ngrams(
        hash_words(words)[0], starts, np.minimum(n_words, width)[text_idx]
    )
    for text_shingles in np.split(shingles, ragged.offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = ragged.run_starts(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(counts))


def merge_groups_in_tile(
    texts: pa.Array, groups: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge ``groups`` connected by near-duplicate texts and return each text's representative group.

    Pairs that share an LSH band are filtered by estimated similarity, then verified on their full
    shingle sets. Each text is compared with one candidate first and with more in each later round.
    Pairs that are already connected are skipped, so a group of duplicates costs about one
    comparison per text.
    """
    shingles, sizes = shingle_sets(texts, config.shingle_words)
    sketches = setsketch.compute_sketches(shingles, sizes, config.registers)
    bitsets = _build_shared_shingle_bitsets(shingles, sizes)
    _, first_idx, group_idx = np.unique(groups, return_index=True, return_inverse=True)
    labels, max_candidates = first_idx[group_idx], 1
    left, right = np.nonzero(np.tril(_match_lsh_bands(sketches, config.bands), -1))
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        is_selected = (
            ragged.concat_ranges(0, ragged.run_lengths(ragged.run_starts(left)))
            < max_candidates
        )
        pairs = np.column_stack((left[is_selected], right[is_selected]))
        for batch in ragged.slice_by_weight(
            np.full(len(pairs), bitsets.shape[1] + config.registers), _WORDS_PER_BATCH
        ):
            a, b = pairs[batch].T
            estimate = setsketch.estimate_jaccard(
                sketches[a], sketches[b], sizes[a], sizes[b]
            )
            a, b = pairs[batch][estimate >= config.lowest_estimate].T
            intersection_size = np.bitwise_count(bitsets[a] & bitsets[b]).sum(
                axis=1, dtype=np.int64
            )
            is_match = 100 * intersection_size >= config.percent * (
                sizes[a] + sizes[b] - intersection_size
            )
            labels = merge_labels(labels, a[is_match], b[is_match])
        left = left[~is_selected]
        right = right[~is_selected]
        max_candidates = 4 * max_candidates
    return groups[labels]


def _match_lsh_bands(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    shares_band = np.zeros((len(sketches), len(sketches)), bool)
    for band in sketches.view(f"V{sketches[0].nbytes // n_bands}").T:
        bucket = np.unique(band, return_inverse=True)[1].astype(np.int32)
        shares_band |= bucket[:, None] == bucket
    return shares_band


def _build_shared_shingle_bitsets(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    _, shingle_idx, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_idx] > 1
    bit_idx = (np.cumsum(counts > 1) - 1)[shingle_idx[is_shared]]
    bitsets = np.zeros((len(sizes), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    word_idx = ragged.row_indices(sizes)[is_shared] * bitsets.shape[1] + bit_idx // 64
    np.add.at(
        bitsets.ravel(), word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return bitsets
