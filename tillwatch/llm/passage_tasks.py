"""Executor-side functions for `passages` that process the words of individual documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillwatch.llm import tokens

# Source documents are sent in blocks, each covering this many passage start positions.
BLOCK_WORDS = 256
BATCH_ROWS = 1000
CANDIDATE_BATCH_SIZE = 128

BLOCK_SCHEMA = pa.schema(
    {"source_doc_id": pa.int64(), "block": pa.int64(), "words": pa.binary()}
)
SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_doc_id": pa.int64(),
        "shift": pa.int32(),
        "similarity": pa.float64(),
    }
)
VERIFIED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "unmatched_starts": pa.list_(pa.int32()),
        "unmatched_hashes": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PassageSearch:
    """Search parameters: passages match if their shingle sets meet the Jaccard `similarity` threshold.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A pair is verified
    immediately if `agreeing_hashes` of the `hashes` MinHash values first occur in the same source.
    Passages that remain unmatched are then searched in every alignment given by a shared shingle.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    agreeing_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.passage_words <= BLOCK_WORDS:
            raise ValueError(
                f"needs 1 <= shingle_words <= passage_words <= {BLOCK_WORDS}"
            )
        if not (1 <= self.agreeing_hashes <= self.hashes and 0 < self.similarity <= 1):
            raise ValueError(
                "needs 1 <= agreeing_hashes <= hashes and 0 < similarity <= 1"
            )

    @property
    def passage_shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1

    def shingles(self, text: bytes) -> np.ndarray:
        return tokens.hash_ngrams(
            tokens.hash_words(tokens.split_lowercase_words(text)), self.shingle_words
        )


def compact_windows(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of each text's Cartesian trees whose subtrees span at least one passage.

    These nodes are the passages' minimum hashes. They include all their own ancestors, so the top
    of the tree can be built from them alone.
    """
    for chunk in tokens.iter_lowercase_chunks(batches):
        shingles = tokens.hash_ngrams(chunk.hashes, search.shingle_words)
        starts = chunk.starts(search.passage_words)
        for seed in range(search.hashes):
            hashes = tokens.mix_hashes(shingles, seed=seed)
            ranks = tokens.rank_hashes(hashes)
            min_positions = tokens.rolling_argmin(ranks, search.passage_shingles)[
                starts
            ]
            centres = min_positions[tokens.runs(min_positions)[0]]
            left, right = _subtree_bounds(centres, ranks[centres], len(ranks))
            row_indices = chunk.row_of[centres]
            first = chunk.bounds[row_indices]
            last = chunk.bounds[row_indices + 1] - search.shingle_words
            yield pa.record_batch(
                {
                    "doc_id": chunk.rows["doc_id"].take(row_indices),
                    "min_hash": hashes[centres].view(np.int64),
                    "left": (np.maximum(left, first) - first).astype(np.int32),
                    "centre": (centres - first).astype(np.int32),
                    "right": (np.minimum(right, last) - first).astype(np.int32),
                }
            )


def cut_blocks(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each text's requested `blocks`, extended to cover every passage that starts in them."""

    def iter_blocks(row: dict) -> Iterator[tuple]:
        words = tokens.split_lowercase_words(row["text"])
        length = BLOCK_WORDS + search.passage_words - 1
        for block in row["blocks"]:
            start = block * BLOCK_WORDS
            yield row["doc_id"], block, b" ".join(words[start : start + length])

    return as_batches(
        chain.from_iterable(map(iter_blocks, iter_rows(batches))), BLOCK_SCHEMA
    )


def verify(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's verified spans and a hash of each passage that needs the exact search."""
    for chunk in tokens.iter_lowercase_chunks(batches):
        shingles = tokens.hash_ngrams(chunk.hashes, search.shingle_words)
        work_items, row_indices = _explode_lists(chunk.rows["work"])
        work_items = work_items.append_column(
            "origin", pa.array(chunk.bounds[row_indices])
        )
        unresolved = work_items.filter(work_items["source_doc_id"].is_null())
        ranges, item_indices = _explode_lists(unresolved["stretches"])
        start = ranges["start"].to_numpy()
        stop = ranges["stop"].to_numpy()
        needs_search = np.zeros(len(shingles), bool)
        needs_search[
            tokens.concat_ranges(
                unresolved["origin"].to_numpy()[item_indices] + start, stop - start
            )
        ] = True

        matches = [[np.zeros(0, int)] * len(SPAN_TYPE)]
        for blocks in tokens.iter_lowercase_chunks(
            [work_items.filter(work_items["words"].is_valid())], "words"
        ):
            matches += _matching_runs(search, shingles, blocks)
        columns = [np.concatenate(column) for column in zip(*matches)]
        order = np.argsort(columns[0], kind="stable")
        start, stop, *match_fields = (column[order] for column in columns)
        needs_search[tokens.concat_ranges(start, stop - start)] = False

        word_offsets = np.arange(chunk.bounds[-1]) - chunk.bounds[chunk.row_of]
        span_fields = (
            word_offsets[start],
            word_offsets[stop - 1] + search.passage_words,
            *match_fields,
        )
        span_arrays = [
            pa.array(values, field.type)
            for values, field in zip(span_fields, SPAN_TYPE)
        ]
        unmatched = np.flatnonzero(needs_search)
        passage_hashes = tokens.hash_ngrams(
            tokens.mix_hashes(shingles), search.passage_shingles
        )
        list_columns = (
            _group_by_row(
                chunk,
                start,
                pa.StructArray.from_arrays(span_arrays, fields=list(SPAN_TYPE)),
            ),
            _group_by_row(chunk, unmatched, word_offsets[unmatched].astype(np.int32)),
            _group_by_row(chunk, unmatched, passage_hashes[unmatched].view(np.int64)),
        )
        yield pa.record_batch([chunk.rows["doc_id"], *list_columns], VERIFIED_SCHEMA)


def verify_realigned(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like `verify`, but check only passages in ranges without a source, and try every alignment.

    The shingle that identified a source may lie past an inserted or deleted word, so its shift may
    differ from the shift of the actual match.
    """

    def verify_row(row: dict, word_hashes: np.ndarray) -> tuple:
        shingles = tokens.hash_ngrams(word_hashes, search.shingle_words)
        spans = []
        needs_search = np.zeros(len(shingles), bool)
        for item in row["work"]:
            for interval in item["stretches"] if item["source_doc_id"] is None else ():
                needs_search[interval["start"] : interval["stop"]] = True
        source_items = (item for item in row["work"] if item["words"])
        for item in sorted(source_items, key=itemgetter("source_doc_id", "block")):
            bounds = (
                (max(interval["start"], 0), interval["stop"])
                for interval in item["stretches"]
            )
            starts = np.hstack(
                [np.flatnonzero(needs_search[lo:hi]) + lo for lo, hi in bounds]
            )
            if not starts.size:
                continue
            source_shingles = search.shingles(item["words"])
            for batch_starts in map(
                np.array, batched(np.unique(starts).tolist(), CANDIDATE_BATCH_SIZE)
            ):
                for start, stop, *match_fields in _nearest_runs(
                    search, shingles, batch_starts, source_shingles, item
                ):
                    needs_search[start:stop] = False
                    spans.append(
                        (start, stop - 1 + search.passage_words, *match_fields)
                    )
        return row["doc_id"], spans, np.flatnonzero(needs_search).astype(np.int32), []

    for chunk in tokens.iter_lowercase_chunks(batches):
        word_hashes = np.split(chunk.hashes, chunk.bounds[1:-1])
        yield from as_batches(
            map(verify_row, iter_rows([chunk.rows]), word_hashes), VERIFIED_SCHEMA
        )


def cut_spans(text: bytes | None, edges: list[int] | None) -> bytes | None:
    """Remove word spans from `text`. `edges` is a sorted, flat list of `[start, end)` offset pairs."""
    if not edges:
        return text
    byte_offsets = [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
    retained_ranges = batched(
        [0, *(byte_offsets[edge] for edge in edges), len(text)], 2
    )
    return b"".join(text[start:end] for start, end in retained_ranges)


def _subtree_bounds(
    positions: np.ndarray, ranks: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each node's subtree, bounded by the nearest lower ranks.

    Pointer jumping finds the nearest lower rank on the left. A reversed copy handles the right.
    """
    sentinel = np.zeros(1, ranks.dtype)
    mirrored_ranks = np.concatenate([sentinel, ranks, sentinel, ranks[::-1]])
    pointers = np.arange(len(mirrored_ranks)) - 1
    active = np.delete(np.arange(1, len(mirrored_ranks)), len(ranks))
    while (
        active := active[mirrored_ranks[pointers[active]] > mirrored_ranks[active]]
    ).size:
        pointers[active] = pointers[pointers[active]]
    bounds = np.concatenate([[0], positions + 1, [size - 1], positions[::-1] - 1])[
        pointers
    ]
    return bounds[1 : len(ranks) + 1], bounds[: len(ranks) + 1 : -1]


def _explode_lists(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten lists of structs, returning the records and the parent list index of each."""
    parent_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return pa.RecordBatch.from_struct_array(lists.flatten()), parent_indices


def _group_by_row(
    chunk: tokens.WordLayout, positions: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group `values` into one list per row by their `positions`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, chunk.bounds).astype(np.int32), values
    )


def _nearest_runs(
    search: PassageSearch,
    shingles: np.ndarray,
    starts: np.ndarray,
    source_shingles: np.ndarray,
    work_item: dict,
) -> Iterator[tuple]:
    """Like `_matching_runs`, but match each passage at `starts` to the most similar one in a block.

    A single matrix product computes the intersection size of every pair. Two passages are aligned
    if they share a shingle at the same position.
    """
    width = search.passage_shingles
    if len(source_shingles) < width:
        return
    positions, window_indices = tokens.covered_positions(starts, width)
    vocabulary, query_codes = np.unique(shingles[positions], return_inverse=True)
    source_codes = np.searchsorted(vocabulary, source_shingles)
    source_codes[vocabulary.take(source_codes, mode="clip") != source_shingles] = len(
        vocabulary
    )

    def encode_multi_hot(passages: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(passages), len(vocabulary) + 1), np.float32)
        vectors[np.arange(len(passages))[:, None], passages] = 1
        return vectors[:, :-1]

    query_vectors = encode_multi_hot(query_codes[window_indices])
    query_sizes = query_vectors.sum(1, keepdims=True).astype(int)
    hit_counts = np.convolve(source_codes < len(vocabulary), np.ones(width), "valid")
    candidates = np.flatnonzero(hit_counts / query_sizes.min() >= search.similarity)
    if not candidates.size:
        return
    candidate_codes = source_codes[candidates[:, None] + np.arange(width)]
    intersection = (query_vectors @ encode_multi_hot(candidate_codes).T).astype(int)
    similarity = intersection / (
        query_sizes
        + distinct_per_window([source_shingles], width)[candidates]
        - intersection
    )
    is_match = similarity >= search.similarity
    rows, columns = is_match.nonzero()
    # In repetitive text every pair can meet the threshold, so downcast the codes to limit memory use.
    code_dtype = np.min_scalar_type(len(vocabulary))
    query_codes = query_codes.astype(code_dtype)[window_indices]
    candidate_codes = candidate_codes.astype(code_dtype)
    is_match[rows, columns] = (query_codes[rows] == candidate_codes[columns]).any(1)
    matched = np.flatnonzero(is_match.any(1))
    best = (similarity * is_match).argmax(1)[matched]
    shifts = candidates[best] + work_item["block"] * BLOCK_WORDS - starts[matched]
    run_keys = zip(
        (starts[matched] - np.arange(len(matched))).tolist(), shifts.tolist()
    )
    matches = zip(
        run_keys, starts[matched].tolist(), similarity[matched, best].tolist()
    )
    for (_, shift), run in groupby(matches, itemgetter(0)):
        _, passage_starts, similarities = zip(*run)
        yield passage_starts[0], passage_starts[-1] + 1, work_item[
            "source_doc_id"
        ], shift, min(similarities)


def _matching_runs(
    search: PassageSearch, shingles: np.ndarray, blocks: tokens.LowercaseChunk
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive matching passage starts, with their source, shift and similarity.

    Candidates are concatenated, and passages that cross a candidate boundary are ignored.
    Candidates identical to their source skip the Jaccard computation.
    """
    width = search.passage_shingles
    block_shingles = tokens.hash_ngrams(blocks.hashes, search.shingle_words)
    ranges, item_indices = _explode_lists(blocks.rows["stretches"])
    start, stop, shift = (
        ranges[name].to_numpy() for name in ("start", "stop", "shift")
    )
    source_id, block, doc_offset = (
        blocks.rows[name].to_numpy()[item_indices]
        for name in ("source_doc_id", "block", "origin")
    )
    block_shift = shift - block * BLOCK_WORDS
    start = np.maximum(start, -block_shift)
    stop = np.minimum(
        stop,
        np.diff(blocks.bounds)[item_indices] - search.passage_words + 1 - block_shift,
    )
    query_start = doc_offset + start
    source_start = blocks.bounds[item_indices] + start + block_shift
    query_stop = doc_offset + stop
    sizes = stop - start + width - 1
    candidates = np.flatnonzero(start < stop)

    for batch_slice in tokens.portions(sizes[candidates], tokens.CHUNK_WORDS):
        batch = candidates[batch_slice]
        positions = tokens.concat_ranges(query_start[batch], sizes[batch])
        query, source = (
            shingles[positions],
            block_shingles[tokens.concat_ranges(source_start[batch], sizes[batch])],
        )
        has_mismatch = np.logical_or.reduceat(
            query != source, np.cumsum(sizes[batch]) - sizes[batch]
        )
        exact = batch[~has_mismatch]
        inexact = batch[has_mismatch]
        yield query_start[exact], query_stop[exact], source_id[exact], shift[
            exact
        ], np.ones(len(exact))
        if not inexact.size:
            continue

        inexact_mask = np.repeat(has_mismatch, sizes[batch])
        positions, query, source = (
            positions[inexact_mask],
            query[inexact_mask],
            source[inexact_mask],
        )
        union_size = distinct_per_window([query, source], width)
        set_size_sum = sum(
            distinct_per_window([side], width) for side in (query, source)
        )
        similarity = (set_size_sum - union_size) / union_size
        in_bounds = positions < np.repeat(query_stop[inexact], sizes[inexact])
        is_match = in_bounds[: len(similarity)] & (similarity >= search.similarity)
        candidate_ids = np.where(
            is_match, np.repeat(inexact, sizes[inexact])[: len(is_match)], -1
        )
        first, last = tokens.runs(candidate_ids)
        min_similarity, run_candidates = (
            np.minimum.reduceat(similarity, first),
            candidate_ids[first],
        )
        run_columns = (
            positions[first],
            positions[last] + 1,
            source_id[run_candidates],
            shift[run_candidates],
            min_similarity,
        )
        yield tuple(values[run_candidates >= 0] for values in run_columns)


def distinct_per_window(arrays: list[np.ndarray], width: int) -> np.ndarray:
    """Count the distinct values across all `arrays` in each sliding window of `width` positions.

    An occurrence is subtracted from every window that also contains the value's previous occurrence.
    """
    values = np.column_stack(arrays).ravel()
    length = len(arrays[0])
    previous, current = (
        positions // len(arrays) for positions in tokens.find_duplicate_pairs(values)
    )
    within_window = current - previous < width
    start_counts = np.bincount(
        np.maximum(current[within_window] - width + 1, 0), minlength=length + 1
    )
    end_counts = np.bincount(previous[within_window] + 1, minlength=length + 1)
    return (
        len(arrays) * width - np.cumsum(start_counts - end_counts)[: length - width + 1]
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting small slices since Python objects use far more memory than Arrow."""
    for batch in batches:
        for offset in range(0, len(batch), 64):
            yield from batch.slice(offset, 64).to_pylist()


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch_rows)), schema)
        for batch_rows in batched(rows, BATCH_ROWS)
    )
