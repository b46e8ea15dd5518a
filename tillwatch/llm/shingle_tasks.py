"""Executor-side functions that `passages` uses to find all candidates for unmatched passages.

Shingles are counted across the whole corpus. They are shuffled as packed arrays, since one row per
shingle would be several times larger. Each `group` of documents hash-partitions its distinct
shingles into buckets, and each `bucket` responds in request order. Hashes are truncated for the
shuffle, so collisions may inflate a count. This adds comparisons but never loses a match.

A group's arrays are held off-heap, so they use narrow dtypes and are freed as early as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from tillwatch.llm import packing, tokens
from tillwatch.llm.packing import packed, unpacked
from tillwatch.llm.passage_tasks import BLOCK_WORDS, PassageSearch, distinct_per_window

SHINGLES_PER_GROUP = 1_000_000
PASSAGE_BATCH_SIZE = 4096

LEVELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "levels": pa.binary()})
POSITION_FIELDS = {"doc_id": pa.int64(), "centre": pa.int32(), "shingle": pa.int64()}
PROBES_SCHEMA = pa.schema(
    POSITION_FIELDS
    | {"most": pa.int32(), "lacks": pa.int32(), "starts": pa.list_(pa.int32())}
)
POSTINGS_SCHEMA = pa.schema(
    POSITION_FIELDS
    | {"fewest": pa.int32(), "may_lack": pa.int32(), "context": pa.int64()}
)


def ask(
    search: PassageSearch, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a request per group and bucket with each shingle's lowest document ID and count."""
    group, shingle_count = {}, 0
    for chunk in tokens.iter_lowercase_chunks(batches):
        hashes = tokens.mix_hashes(
            tokens.hash_ngrams(chunk.hashes, search.shingle_words)
        )
        doc_ids = chunk.rows["doc_id"].to_pylist()
        for doc_id, start, end in zip(doc_ids, chunk.bounds, chunk.bounds[1:]):
            if end - start >= search.passage_words:
                group[doc_id] = hashes[start : end - search.shingle_words + 1].copy()
                shingle_count += len(group[doc_id])
        if shingle_count >= SHINGLES_PER_GROUP:
            yield _flush_group(group, buckets)
            shingle_count = 0
    if group:
        yield _flush_group(group, buckets)


def answer(parcels: pa.Table) -> pa.Table:
    """Return each shingle's level: the bit length of its count, negated for its first document."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    keys, id_deltas, counts, base_ids = (packing.parts(parcels, i) for i in range(4))
    sizes = [len(part) // 4 for part in keys]
    doc_ids = np.cumsum(packing.upcast(id_deltas, sizes))
    id_offsets = (
        np.frombuffer(b"".join(base_ids), np.int64) - doc_ids[np.cumsum(sizes) - sizes]
    )
    doc_ids += np.repeat(id_offsets, sizes)
    codes, min_doc_ids = _factorize_with_min(
        np.frombuffer(b"".join(keys), np.uint32), doc_ids
    )
    levels = np.frexp(np.bincount(codes, packing.upcast(counts, sizes)))[1].astype(
        np.int8
    )[codes]
    signed_levels = np.where(doc_ids > min_doc_ids[codes], levels, -levels)
    return packing.pack_responses(
        parcels, packing.to_binary_slices(signed_levels, sizes)
    )


def read_responses(search: PassageSearch, parcels: pa.Table) -> pa.Table:
    """Return `levels` for the group's documents where a passage shares enough shingles to match."""
    metadata, bucket_levels = packing.unpack_responses(parcels, np.int8)
    doc_ids, sizes = (unpacked(part, np.int64) for part in metadata[:2])
    back_offsets = unpacked(metadata[2], np.int32)
    radix_keys = [unpacked(part, np.uint8) for part in metadata[3:]]
    levels = np.zeros(len(back_offsets), np.int8)
    responses = np.zeros(len(radix_keys[0]), np.int8)
    responses[np.lexsort(radix_keys)] = bucket_levels
    levels[back_offsets == 0] = responses
    unique_cumsum = np.zeros(len(levels) + 1, np.int32)
    np.cumsum(levels == -1, dtype=np.int32, out=unique_cumsum[1:])

    doc_idx = np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)
    later = np.flatnonzero(back_offsets).astype(np.int32)
    first = later - back_offsets[later]
    levels[later] = np.where(
        doc_idx[first] < doc_idx[later], np.abs(levels[first]), levels[first]
    )
    width = search.passage_shingles
    can_match = unique_cumsum[width:] - unique_cumsum[:-width] <= _max_missing_shingles(
        search
    )
    start_doc = doc_idx[: len(can_match)]
    end_doc = doc_idx[width - 1 :]
    candidates = np.flatnonzero(
        np.bincount(start_doc[can_match & (start_doc == end_doc)])
    )
    doc_levels = np.split(levels, np.cumsum(sizes))
    return pa.table(
        [doc_ids[candidates], [packed(doc_levels[i]) for i in candidates]],
        schema=LEVELS_SCHEMA,
    )


def probes(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield prefix-filter probes for the unmatched passages at `starts`.

    Every match must contain at least one probe shingle. A passage's distinct shingles are ordered
    with previously unseen ones first, then by frequency level. A match `lacks` every shingle before
    the first shared one, so that shingle must lie in a short prefix. Each probe only applies to
    matches with at `most` that many distinct shingles. `lacks` is -1 when there is no such limit.
    """
    width = search.passage_shingles
    for chunk in tokens.iter_lowercase_chunks(batches):
        shingles = tokens.hash_ngrams(chunk.hashes, search.shingle_words)
        signed_levels = np.zeros(len(shingles), np.int8)
        is_unmatched = np.zeros(len(shingles), bool)
        signed_levels[chunk.starts(search.shingle_words)] = _unpack_levels(chunk)
        is_unmatched[chunk.starts(search.passage_words)] = True
        for offset, spans in zip(chunk.bounds.tolist(), chunk.rows["spans"]):
            bounds = (
                spans.values.flatten().to_numpy().tolist() if spans.is_valid else ()
            )
            for start, end in batched(bounds, 2):
                is_unmatched[
                    offset + start : offset + end - search.passage_words + 1
                ] = False

        is_new = signed_levels < 0
        recurring = np.flatnonzero(signed_levels < -1)
        is_new[recurring[tokens.find_duplicate_pairs(shingles[recurring])[1]]] = False
        new_cumsum = np.concatenate([[0], np.cumsum(is_new)])
        queries = np.flatnonzero(is_unmatched)
        queries = queries[
            new_cumsum[queries + width] - new_cumsum[queries]
            <= _max_missing_shingles(search)
        ]
        shingles = shingles.view(np.int64)
        levels = signed_levels.clip(0)
        for starts, positions, size, rank in _rarest_shingle_candidates(
            search, shingles, levels, queries
        ):
            max_size = np.minimum(
                _floor_with_tolerance((size - rank) / search.similarity - rank), width
            )
            num_missing = np.where(max_size < width, rank, -1)
            probe_keys = (
                (positions * (width + 1) + max_size) * (width + 1) + num_missing + 1
            )
            shared_idx = np.flatnonzero(levels[positions] > 0)
            order = shared_idx[np.argsort(probe_keys[shared_idx], kind="stable")]
            run_starts = tokens.runs(probe_keys[order])[0]
            rows = chunk.row_of[starts]
            probe_idx = order[run_starts]
            local_starts = (starts - chunk.bounds[rows])[order].astype(np.int32)
            columns = (
                chunk.rows["doc_id"].take(rows[probe_idx]),
                (positions - chunk.bounds[rows])[probe_idx].astype(np.int32),
                shingles[positions[probe_idx]],
                max_size[probe_idx],
                num_missing[probe_idx].astype(np.int32),
                pa.ListArray.from_arrays(
                    np.append(run_starts, len(order)).astype(np.int32), local_starts
                ),
            )
            yield pa.record_batch(list(columns), PROBES_SCHEMA)


def holders(
    search: PassageSearch, screen: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each occurrence of a shared shingle that passes the `screen` bitmap.

    Each posting summarizes the passages that cover it: `context` is a hash of all of them, and
    `fewest` is their minimum distinct shingle count. For passages with repeated shingles,
    `may_lack` is how many of a match's shingles can be missing if this is the rarest shared one.
    """
    width = search.passage_shingles
    for chunk in tokens.iter_lowercase_chunks(batches):
        starts = chunk.starts(search.shingle_words)
        abs_levels = np.abs(_unpack_levels(chunk))
        shingles = tokens.hash_ngrams(chunk.hashes, search.shingle_words)
        is_hit = abs_levels > 1
        bits = shingles[starts[is_hit]].view(np.int64) & (64 * len(screen) - 1)
        is_hit[abs_levels > 1] = (screen[bits >> 6] >> (bits & 63)) & 1
        if not is_hit.any():
            continue
        near_hit = _rolling_any(np.pad(is_hit, width - 1), 2 * width - 1)
        starts = starts[near_hit]
        abs_levels = abs_levels[near_hit]
        is_hit = is_hit[near_hit]

        rows = chunk.row_of[starts]
        # Pad between documents so that context hashes never include an adjacent document.
        positions = np.arange(len(starts)) + (rows + 1) * width
        padded = np.zeros(positions[-1] + 2 * width, np.uint64)
        padded_hits = np.zeros(len(padded), bool)
        padded[positions], padded_hits[positions] = shingles[starts], is_hit
        contexts = tokens.hash_ngrams(tokens.mix_hashes(padded), 2 * width - 1)
        passage_starts = positions[
            starts + search.passage_words <= chunk.bounds[rows + 1]
        ]
        passage_starts = passage_starts[
            _rolling_any(padded_hits, width)[passage_starts]
        ]
        sizes = np.full(len(padded), width, np.uint64)
        sizes[passage_starts] = distinct_per_window([padded], width)[passage_starts]
        min_sizes = sizes[
            tokens.rolling_argmin(tokens.rank_hashes(sizes << np.uint64(32)), width)
        ]

        levels = np.zeros(len(padded), np.int8)
        max_missing = np.full(len(padded), -1, np.int32)
        levels[positions] = abs_levels
        repeating = passage_starts[sizes[passage_starts] < width]
        for _, idx, size, rank in _rarest_shingle_candidates(
            search, padded.view(np.int64), levels, repeating
        ):
            np.maximum.at(
                max_missing,
                idx,
                _floor_with_tolerance((size - rank) / search.similarity - size),
            )

        context_starts = positions[is_hit] - width + 1
        columns = (
            chunk.rows["doc_id"].take(rows[is_hit]),
            (starts - chunk.bounds[rows])[is_hit].astype(np.int32),
            padded[positions[is_hit]].view(np.int64),
            min_sizes[context_starts].astype(np.int32),
            max_missing[positions[is_hit]],
            contexts[context_starts].view(np.int64),
        )
        yield pa.record_batch(list(columns), POSTINGS_SCHEMA)


def _rolling_any(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of size `width`."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        flags = flags[:-step] | flags[step:]
        covered += step
    return flags


def _unpack_levels(chunk: tokens.WordLayout) -> np.ndarray:
    return np.concatenate(
        [unpacked(part, np.int8) for part in chunk.rows["levels"].to_pylist()]
    )


def _max_missing_shingles(search: PassageSearch) -> int:
    """Return the maximum number of a passage's shingles that can be missing from a match."""
    width = search.passage_shingles
    return max(n for n in range(width) if (width - n) / width >= search.similarity)


def _rarest_shingle_candidates(
    search: PassageSearch, shingles: np.ndarray, levels: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the shingles that could be the rarest one a passage at `starts` shares with a match.

    Each batch has four parallel arrays: the passage start, the shingle position, the passage's
    distinct shingle count, and the shingle's zero-based rank among those distinct shingles.
    """
    for batch_offset in range(0, len(starts), PASSAGE_BATCH_SIZE):
        batch_starts = starts[batch_offset : batch_offset + PASSAGE_BATCH_SIZE]
        # Passages overlap, so rank their shingles once and sort only small integers per passage.
        positions, window_idx = tokens.covered_positions(
            batch_starts, search.passage_shingles
        )
        values, sort_keys = np.unique(shingles[positions], return_inverse=True)
        sort_keys += levels[positions].astype(np.int64) * len(values)
        ordered = np.sort(
            (sort_keys * BLOCK_WORDS)[window_idx] + np.arange(search.passage_shingles)
        )
        is_distinct = np.ones(ordered.shape, bool)
        is_distinct[:, 1:] = np.diff(ordered // BLOCK_WORDS) != 0
        rank = is_distinct.cumsum(1, dtype=np.int32) - 1
        size = rank[:, -1:] + 1
        rows, cols = (
            is_distinct & ((size - rank) / size >= search.similarity)
        ).nonzero()
        offsets = ordered[rows, cols] % BLOCK_WORDS
        yield batch_starts[rows], batch_starts[rows] + offsets, size[rows, 0], rank[
            rows, cols
        ]


def _floor_with_tolerance(values: np.ndarray) -> np.ndarray:
    """Round down, tolerating floating-point error that leaves a value just below an integer."""
    return np.floor(values + 1e-9).astype(np.int32)


def _flush_group(group: dict[int, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Pack the group's metadata and one request per bucket, emptying `group` in place."""
    doc_ids = np.array(sorted(group), np.int64)
    sizes = np.array([len(group[doc_id]) for doc_id in doc_ids.tolist()], np.int64)
    hashes = np.concatenate([group.pop(doc_id) for doc_id in doc_ids.tolist()])
    back_offsets, counts = _count_occurrences(hashes)
    is_first = back_offsets == 0
    keys = hashes.astype(np.uint32)[is_first]
    hashes >>= np.uint64(32)
    bucket_ids = hashes.astype(np.uint32)[is_first] % np.uint32(buckets)
    radix_keys = [
        (bucket_ids >> bits).astype(np.uint8)
        for bits in range(0, buckets.bit_length(), 8)
    ]
    metadata = packing.pack_metadata(doc_ids, sizes, back_offsets, *radix_keys)
    del hashes, back_offsets

    order = np.lexsort(radix_keys)
    doc_idx = np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)[is_first]
    for column in (keys, counts, bucket_ids, doc_idx):
        column[:] = column[order]
    del order
    starts, ends = tokens.runs(bucket_ids)
    id_deltas = doc_ids[doc_idx]
    id_deltas[1:] -= id_deltas[:-1]
    id_deltas[starts] = 0
    id_deltas, counts = packing.downcast(id_deltas.view(np.uint64)), packing.downcast(
        counts
    )
    parts = [
        packing.to_binary_slices(column, ends - starts + 1)
        for column in (keys, id_deltas, counts)
    ]
    base_ids = packing.to_binary_slices(doc_ids[doc_idx[starts]], np.ones_like(starts))
    return packing.pack_requests(metadata, bucket_ids[starts], *parts, base_ids)


def _count_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's offset back to its first occurrence, and a count per first occurrence."""
    earlier, later = tokens.find_duplicate_pairs(hashes)
    back_offsets = np.zeros(len(hashes), np.int32)
    counts = np.ones(len(hashes), np.int32)
    counts[later] = 0
    run_starts = np.flatnonzero(counts[earlier])
    first_positions = earlier[run_starts]
    repeat_counts = np.diff(run_starts, append=len(later))
    back_offsets[later] = later - np.repeat(first_positions, repeat_counts)
    counts[first_positions] += repeat_counts
    return back_offsets, counts[back_offsets == 0]


def _factorize_with_min(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize `keys`, returning each entry's integer code and the minimum value per code."""
    ranked = np.sort(tokens.rank_hashes(keys.astype(np.uint64) << np.uint64(32)))
    order = (ranked & tokens.POSITION_MASK).view(np.int64)
    codes = np.zeros(len(keys), np.int64)
    codes[order[1:]] = np.cumsum((ranked[1:] ^ ranked[:-1]) > tokens.POSITION_MASK)
    min_values = np.full(codes[order[-1]] + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, values)
    return codes, min_values
