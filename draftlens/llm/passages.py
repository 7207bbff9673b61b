"""Remove the passages that an earlier document already holds, found by difference-cover anchors.

A difference cover is a set of residues whose differences give every residue of a period. Wherever
two equal passages begin, both therefore reach a cover position after the same number of words, less
than a period (Burkhardt and Kärkkäinen, 2003). So it is enough to hash short *anchors* at the cover
positions, a fifth of all: two equal windows always share one at the same offset.

Each anchor that two documents share is then extended, left and right, to the full windows around
it. Extensions meet by their 128-bit fingerprints instead of pair by pair, so a passage in a million
documents costs a million records and yet every earlier partner counts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.llm import ragged
from draftlens.llm.frames import (
    columns_except,
    group_round_robin,
    choose_group_count,
    valid_text,
)
from draftlens.llm.words import (
    hash_ngrams,
    hash_words,
    mix64,
    split_words,
    iter_text_slices,
)
from draftlens.operators.joins import lookup_join

_DOCUMENT_KEY = ["doc", "version"]
_MAX_DOC_ID = (1 << 63) - 1
_TEXT_BYTES_PER_BUCKET = 4 << 20
_COMBINE_BATCH_SIZE = 1 << 19
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_LOCATION_FIELDS = [("position", "<i4"), ("doc", "<i8"), ("version", "<i8")]
_PACKED_SCHEMA = "bucket int, is_matched boolean, records binary"
_POSITIONS_SCHEMA = "doc long, version long, positions array<int>"


@dataclass(frozen=True)
class DifferenceCover:
    """The ``residues`` modulo ``period`` at which anchors begin."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period or not set(self.residues) <= differences:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Cut from ``text`` every run of ``window`` words that a smaller ``doc_id`` also has.

    Windows are judged on the input. Adds ``n_words`` (before the cut), ``n_removed`` and the
    ``removed_spans`` as word positions from 0, the end excluded; columns of these names are
    replaced. What stays keeps its white space, and a text without repeats is unchanged.

    Every row is returned, and a text of any length is searched whole. A null text has no words and
    stays null. A null id comes after all others. Rows with equal ids take nothing from each other,
    and neither do the repeats within one text. An empty table stays empty.
    """
    if window < cover.period:
        raise ValueError(
            "The window must be at least as long as the period of the cover."
        )
    result = StructType.fromDDL(_RESULT_SCHEMA)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        valid_text("text"),
        F.struct(*columns_except(docs, result.names)).alias("others"),
    )
    corpus = _with_versions(rows)
    size = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = choose_group_count(corpus, size, _TEXT_BYTES_PER_BUCKET)

    anchors = partial(_select_anchors, length=window - cover.period + 1, cover=cover)
    shared = _NgramMatcher(lanes=1, report_earliest=True).match(
        corpus.drop("others"), anchors, buckets
    )
    # Both joins take all columns of the corpus, so that they share one shuffle of it.
    extensions = partial(_select_candidate_windows, window=window, period=cover.period)
    anchored = lookup_join(corpus, shared, _DOCUMENT_KEY)
    repeated = _NgramMatcher(lanes=2, report_earliest=False).match(
        anchored, extensions, buckets
    )
    return (
        lookup_join(corpus, repeated, _DOCUMENT_KEY, "left")
        .mapInArrow(
            partial(_remove_passages_from_batches, window=window),
            StructType([corpus.schema["others"], *result]),
        )
        .select("others.*", *result.names)
    )


def _with_versions(rows: DataFrame) -> DataFrame:
    """Add a ``version`` that tells apart the texts of one ``doc``.

    Every record carries it. Where no id repeats it is therefore 0, which the shuffle compresses away.
    """
    are_unique = rows.groupBy("doc").count().filter(F.col("count") > 1).isEmpty()
    return rows.withColumn(
        "version", F.lit(0).cast("long") if are_unique else F.xxhash64("text")
    )


def _select_anchors(
    _: pa.RecordBatch, n_words: np.ndarray, length: int, cover: DifferenceCover
) -> tuple[np.ndarray, int]:
    """Which words of a slice begin an anchor, and the anchors' length."""
    position = ragged.concat_ranges(0, n_words)
    is_covered = np.isin(np.arange(cover.period), cover.residues)
    return (
        is_covered[position % cover.period]
        & (position + length <= np.repeat(n_words, n_words)),
        length,
    )


def _select_candidate_windows(
    rows: pa.RecordBatch, n_words: np.ndarray, window: int, period: int
) -> tuple[np.ndarray, int]:
    """Which words of a slice begin a window around a shared anchor, and the windows' length."""
    anchor, anchors_per_row = ragged.from_list_array(rows["positions"])
    row = ragged.row_indices(anchors_per_row)
    bounds = ragged.offsets(n_words)
    leftmost = np.maximum(anchor - period + 1, 0)
    end = np.maximum(np.minimum(anchor, n_words[row] - window) + 1, leftmost)
    return _coverage_mask(bounds[row] + leftmost, bounds[row] + end, bounds[-1]), window


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(changes[:-1]) > 0


_NgramSelector = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, int]]


@dataclass(frozen=True)
class _NgramMatcher:
    """Finds the runs of words that several documents have, by fingerprints of 64 bits per lane.

    A task first matches its own runs. Only the earliest holder of each goes on to the bucket of the
    fingerprint, so a very common run does not flood it. Matched places then go to the bucket of
    their document. Records travel packed, a row per bucket, without the bits that chose the bucket.
    """

    lanes: int
    report_earliest: bool

    @property
    def _sent(self) -> list[tuple[str, str]]:
        return [("low", "<u4"), ("high", "<u8")][: self.lanes] + _LOCATION_FIELDS

    def match(
        self, corpus: DataFrame, choose: _NgramSelector, buckets: int
    ) -> DataFrame:
        """Per document, the ``positions`` of those chosen runs that are matched."""

        def homeward(matched: np.ndarray) -> pa.RecordBatch:
            home = mix64((matched["doc"] ^ matched["version"]).view(np.uint64))
            return _pack(matched, _LOCATION_FIELDS, home % buckets)

        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in _coalesce_batches(self._fingerprints(batches, choose)):
                matched, earliest = self._split(records)
                yield homeward(matched)
                yield _pack(earliest, self._sent, earliest["route"] % buckets)

        def settle(packs: pa.Table) -> pa.Table:
            matched, _ = self._split(
                _unpack(packs.filter(~pc.field("is_matched")), self._sent)
            )
            return pa.concat_tables(
                [pa.table(homeward(matched)), packs.filter(packs["is_matched"])]
            )

        # In a fixed order, a task that is run again matches the same runs itself as it did before.
        scattered = corpus.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
            scatter, _PACKED_SCHEMA
        )
        settled = group_round_robin(scattered, "bucket").applyInArrow(
            settle, _PACKED_SCHEMA
        )
        return group_round_robin(settled, "bucket").applyInArrow(
            _group_positions_by_document, _POSITIONS_SCHEMA
        )

    def _fingerprints(
        self, batches: Iterator[pa.RecordBatch], choose: _NgramSelector
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in iter_text_slices(batch["text"]):
                rows = batch[part]
                rows = rows.filter(
                    ragged.run_starts(
                        *(np.asarray(rows[name]) for name in _DOCUMENT_KEY)
                    )
                )
                words, n_words = split_words(rows["text"])
                is_chosen, length = choose(rows, n_words)
                starts = np.flatnonzero(is_chosen)
                row = ragged.row_indices(n_words)[starts]
                first, *others = (
                    hash_ngrams(lane, starts, length)
                    for lane in hash_words(words, self.lanes)
                )
                place = [
                    starts - ragged.offsets(n_words)[row],
                    *(np.asarray(rows[key])[row] for key in _DOCUMENT_KEY),
                ]
                fields = [first >> 32, first & 0xFFFFFFFF, *others, *place]
                yield np.rec.fromarrays(fields, [("route", "<u4"), *self._sent])

    def _split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The records that are matched among these, and those of each run's earliest document."""
        fingerprint = records.dtype.names[: -len(_LOCATION_FIELDS)]
        records = records.take(np.lexsort([records[part] for part in fingerprint]))
        is_first = ragged.run_starts(*(records[part] for part in fingerprint))
        starts = np.flatnonzero(is_first)
        sizes = ragged.run_lengths(is_first)
        is_later = records["doc"] > np.repeat(
            np.minimum.reduceat(records["doc"], starts), sizes
        )
        is_shared = np.repeat(np.logical_or.reduceat(is_later, starts), sizes)
        return records.compress(
            is_shared if self.report_earliest else is_later
        ), records.compress(~is_later)


def _coalesce_batches(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    waiting = []
    for part in parts:
        waiting.append(part)
        if sum(map(len, waiting)) >= _COMBINE_BATCH_SIZE:
            yield np.concatenate(waiting)
            waiting = []
    if waiting:
        yield np.concatenate(waiting)


def _pack(
    records: np.ndarray, fields: list[tuple[str, str]], bucket: np.ndarray
) -> pa.RecordBatch:
    # Records of one document lie together, which lets the shuffle compress their ids.
    ordered = records.take(np.lexsort((records["doc"], bucket)))[
        [name for name, _ in fields]
    ].astype(fields)
    used, sizes = np.unique(bucket, return_counts=True)
    packs = ragged.to_binary_array(ordered.view(np.uint8), sizes * ordered.itemsize)
    columns = [
        used.astype(np.int32),
        np.full(len(used), fields == _LOCATION_FIELDS),
        packs,
    ]
    return pa.record_batch(columns, ["bucket", "is_matched", "records"])


def _unpack(packs: pa.Table, fields: list[tuple[str, str]]) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(packs["records"])), fields)


def _group_positions_by_document(packs: pa.Table) -> pa.Table:
    places = _unpack(packs, _LOCATION_FIELDS)
    places = places.take(np.lexsort([places[name] for name, _ in _LOCATION_FIELDS]))
    is_first = ragged.run_starts(places["doc"], places["version"])
    positions = ragged.to_list_array(
        places["position"].copy(), ragged.run_lengths(is_first)
    )
    return pa.table(
        {name: places[name][is_first] for name in _DOCUMENT_KEY}
        | {"positions": positions}
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            rows = batch[part]
            starts, sizes = ragged.from_list_array(rows["positions"])
            bounds = ragged.offsets(sizes)
            texts, spans = rows["text"].to_pylist(), [[] for _ in sizes]
            for row in np.flatnonzero(sizes):
                texts[row], spans[row] = _remove_passages_from_text(
                    texts[row], starts[bounds[row] : bounds[row + 1]], window
                )
            yield pa.record_batch(
                {
                    "others": rows["others"],
                    "text": pa.array(texts, rows["text"].type),
                    "n_words": split_words(rows["text"])[1],
                    "n_removed": [
                        sum(end - start for start, end in removed) for removed in spans
                    ],
                    "removed_spans": pa.array(spans, _SPANS_TYPE),
                }
            )


def _remove_passages_from_text(
    text: str, starts: np.ndarray, window: int
) -> tuple[str, list[tuple[int, int]]]:
    """The text without the windows at ``starts`` and the space after them, and the spans cut."""
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_number = np.cumsum(in_word & ragged.run_starts(in_word))
    is_removed = np.pad(_coverage_mask(starts, starts + window, word_number[-1]), 1)
    kept = data[~is_removed[word_number]].tobytes()
    edges = np.flatnonzero(np.diff(is_removed)).tolist()
    return (kept.rstrip() if is_removed[-2] else kept).decode(), list(
        zip(edges[::2], edges[1::2])
    )
