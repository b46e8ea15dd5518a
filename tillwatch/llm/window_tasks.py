"""Executor-side functions for `passages` that align windows with their keys' first occurrences.

A window is a hash (`key`) that occurs at position `centre` in a document and represents the range
[`start`, `stop`). There are too many windows to shuffle and sort as individual rows. So, as in
shingle counting, each `group` of whole documents sends packed request arrays to buckets, and each
`bucket` responds in request order. Keys are deduplicated per group, so hot keys don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from tillwatch.llm import packing, tokens
from tillwatch.llm.passage_tasks import PassageSearch, compact_windows

GROUP_WINDOWS = 200_000

WINDOWS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.int64(),
        "centre": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
MATCH_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "shift": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
# A request holds a key's first occurrence in a group; a response is the delta to the global first.
REQUEST_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("centre", "<i4")])
RESPONSE_DTYPE = np.dtype([("doc_id", "<i8"), ("centre", "<i4")])

WindowGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def min_hashed(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compact MinHash windows for whole documents, each spanning its passages' starts."""
    max_offset = search.passage_shingles - 1
    for hash_batches in batched(compact_windows(search, batches), search.hashes):
        ids, keys, left, centre, right = (
            c.to_numpy() for c in pa.Table.from_batches(hash_batches)
        )
        start = np.maximum(left, centre - max_offset)
        stop = np.minimum(right - max_offset, centre) + 1
        yield pa.record_batch([ids, keys, centre, start, stop], WINDOWS_SCHEMA)


def unmatched(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a window spanning the words of each passage that `verify` left for exact matching."""
    for batch in batches:
        sizes = batch["unmatched_starts"].value_lengths().to_numpy()
        for rows in tokens.portions(sizes, tokens.CHUNK_WORDS):
            ids = np.repeat(batch["doc_id"][rows].to_numpy(), sizes[rows])
            keys = batch["unmatched_hashes"][rows].flatten().to_numpy()
            start = batch["unmatched_starts"][rows].flatten().to_numpy()
            yield pa.record_batch(
                [ids, keys, start, start, start + search.passage_words], WINDOWS_SCHEMA
            )


def ask(
    windows: WindowGenerator, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each group's metadata and requests. A document's `windows` must be in a single batch."""
    group, size = [], 0
    for batch in filter(len, windows(batches)):
        group.append(batch)
        size += len(batch)
        if size >= GROUP_WINDOWS:
            yield _flush_group(pa.Table.from_batches(group), buckets)
            group, size = [], 0
    if group:
        yield _flush_group(pa.Table.from_batches(group), buckets)


def answer(parcels: pa.Table) -> pa.Table:
    """Return the delta from each request in a bucket to its key's global first occurrence."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    parts = packing.parts(parcels, 0)
    requests = np.frombuffer(b"".join(parts), REQUEST_DTYPE)
    order, counts, earliest = _find_first_occurrences(
        *(requests[name] for name in REQUEST_DTYPE.names)
    )
    responses = np.empty(len(requests), RESPONSE_DTYPE)
    for name in RESPONSE_DTYPE.names:
        responses[name][order] = np.repeat(earliest[name], counts)
        responses[name] -= requests[name]
    sizes = [len(part) // REQUEST_DTYPE.itemsize for part in parts]
    return packing.pack_responses(parcels, packing.to_binary_slices(responses, sizes))


def stretches(agreeing: int, held_before: int | None, parcels: pa.Table) -> pa.Table:
    """Return maximal spans where at least `agreeing` windows match another document at one shift.

    If `held_before` is set, also return spans with a null source that are covered by at least that
    many duplicate windows, regardless of where they first occurred.
    """
    ids, doc_index, source_id, shift, start, stop = _link_duplicate_windows(parcels)
    cross_doc = np.flatnonzero(source_id != ids[doc_index])
    doc_shift_keys = (doc_index[cross_doc].astype(np.int64) << 32) + shift[cross_doc]
    labels = _factorize(
        _factorize(source_id[cross_doc]) << 32 | _factorize(doc_shift_keys)
    )
    link_by_label = np.empty(len(cross_doc), np.int64)
    link_by_label[labels] = cross_doc
    label, *bounds = _find_overlaps(labels, start[cross_doc], stop[cross_doc], agreeing)
    link_index = link_by_label[label]
    spans = [
        [ids[doc_index[link_index]], source_id[link_index], shift[link_index], *bounds]
    ]
    if held_before is not None:
        label, *bounds = _find_overlaps(
            doc_index.astype(np.int64), start, stop, held_before
        )
        spans.append([ids[label], pa.nulls(len(label)), pa.nulls(len(label)), *bounds])
    return pa.concat_tables(
        pa.table(columns, schema=MATCH_SPANS_SCHEMA) for columns in spans
    )


def _flush_group(group: pa.Table, buckets: int) -> pa.RecordBatch:
    """Pack a group's requests and metadata, sorting windows by key to match the response order."""
    doc_ids = group["doc_id"].to_numpy()
    centre = group["centre"].to_numpy()
    # Rehash the keys: MinHash values skew low and would all land in the first buckets.
    keys = tokens.mix_hashes(group["key"].to_numpy().view(np.uint64))
    order, counts, earliest = _find_first_occurrences(keys, doc_ids, centre)
    encoded_ids = pa.array(doc_ids).dictionary_encode()
    ids = encoded_ids.dictionary.to_numpy()
    doc_index = encoded_ids.indices.to_numpy()
    offsets = (
        (group[name].to_numpy() - centre).astype(np.int16) for name in ("start", "stop")
    )
    sorted_columns = (column[order] for column in (doc_index, centre, *offsets))
    metadata = packing.pack_metadata(ids, counts.astype(np.int32), *sorted_columns)

    bucket_ids = ((earliest["key"] >> 32) * buckets >> 32).astype(np.int64)
    run_starts, run_ends = tokens.runs(bucket_ids)
    return packing.pack_requests(
        metadata,
        bucket_ids[run_starts],
        packing.to_binary_slices(earliest, run_ends - run_starts + 1),
    )


def _link_duplicate_windows(parcels: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a group's ids and each duplicate window's doc index, source, shift, start and stop."""
    metadata, responses = packing.unpack_responses(parcels, RESPONSE_DTYPE)
    dtypes = np.int64, np.int32, np.int32, np.int32, np.int16, np.int16
    ids, counts, doc_index, centre, start_offset, stop_offset = map(
        packing.unpacked, metadata, dtypes
    )
    first_id, first_centre = _earliest_per_group(ids[doc_index], centre, counts)
    source_id = np.repeat(first_id + responses["doc_id"], counts)
    shift = np.repeat(first_centre + responses["centre"], counts) - centre
    duplicates = np.flatnonzero((source_id != ids[doc_index]) | (shift != 0))
    return ids, *(
        column[duplicates]
        for column in (
            doc_index,
            source_id,
            shift,
            centre + start_offset,
            centre + stop_offset,
        )
    )


def _find_first_occurrences(
    keys: np.ndarray, ids: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys' sort order, and the count and first occurrence of each distinct key."""
    order = np.argsort(keys)
    run_starts, run_ends = tokens.runs(keys[order])
    counts = run_ends - run_starts + 1
    earliest = np.empty(len(run_starts), REQUEST_DTYPE)
    earliest["key"] = keys[order[run_starts]]
    earliest["doc_id"], earliest["centre"] = _earliest_per_group(
        ids[order], centres[order], counts
    )
    return order, counts, earliest


def _earliest_per_group(
    ids: np.ndarray, centres: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum (id, centre) pair of each run, with run lengths given by `counts`."""
    run_starts = np.cumsum(counts) - counts
    min_ids = np.minimum.reduceat(ids, run_starts)
    masked_centres = np.where(
        ids == np.repeat(min_ids, counts), centres, np.iinfo(np.int32).max
    )
    return min_ids, np.minimum.reduceat(masked_centres, run_starts)


def _find_overlaps(
    labels: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return maximal (label, start, stop) spans covered by `min_count` or more same-label intervals.

    The threshold is met from when interval n + `min_count` - 1 opens until the n-th one closes.
    """
    opens = np.sort(labels << 32 | starts)[min_count - 1 :]
    closes = np.sort(labels << 32 | stops)[: len(opens)]
    opens, closes = opens[opens < closes], closes[opens < closes]
    gaps = np.ones(len(opens) + 1, bool)
    gaps[1:-1] = opens[1:] > closes[:-1]
    opens, closes = opens[gaps[:-1]], closes[gaps[1:]]
    return opens >> 32, opens.astype(np.int32), closes.astype(np.int32)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode each distinct value as a dense integer code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
