"""Serialize arrays into binary rows to avoid shuffling many small entries individually.

A message holds a request from one `group` of documents to one `bucket`, or the response to it.
Messages get smaller as the corpus and bucket count grow, so a group's messages are built in one batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Group ids are negative. The row whose `bucket` is the group id holds metadata for decoding responses.
MESSAGE_SCHEMA = pa.schema(
    {"group": pa.int64(), "bucket": pa.int64(), "content": pa.list_(pa.binary())}
)


def pack_metadata(doc_ids: np.ndarray, *extra_arrays: np.ndarray) -> pa.RecordBatch:
    """Build a document group's metadata row, containing `doc_ids` followed by `extra_arrays`."""
    group_id = -1 - (xxhash.xxh3_64_intdigest(doc_ids.tobytes()) >> 1)
    return pa.record_batch(
        [[group_id], [group_id], [list(map(packed, [doc_ids, *extra_arrays]))]],
        MESSAGE_SCHEMA,
    )


def pack_requests(
    metadata: pa.RecordBatch, buckets: np.ndarray, *payloads: pa.Array
) -> pa.RecordBatch:
    """Return a group's metadata row, then one request per bucket with its slice of each payload."""
    group_ids = pa.repeat(metadata["group"][0], len(buckets))
    return pa.concat_batches(
        [
            metadata,
            pa.record_batch(
                [group_ids, buckets, _zip_columns(*payloads)], MESSAGE_SCHEMA
            ),
        ]
    )


def pack_responses(requests: pa.Table, payload: pa.Array) -> pa.Table:
    """Build responses by replacing each request's content with its slice of `payload`."""
    return pa.table(
        [requests["group"], requests["bucket"], _zip_columns(payload)],
        schema=MESSAGE_SCHEMA,
    )


def unpack_responses(
    messages: pa.Table, kind: np.dtype | type
) -> tuple[list[bytes], np.ndarray]:
    """Return a group's packed metadata arrays and its responses concatenated in bucket order."""
    sorted_messages = messages.sort_by("bucket")
    return sorted_messages["content"][0].as_py(), np.frombuffer(
        b"".join(parts(sorted_messages[1:], 0)), kind
    )


def to_binary_slices(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `values` into consecutive binary slices, with element counts given by `sizes`."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def parts(messages: pa.Table, index: int) -> list[bytes]:
    """Return the payload at `index` from every message."""
    return pc.list_element(messages["content"], index).to_numpy().tolist()


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max()))


def upcast(buffers: list[bytes], sizes: list[int]) -> np.ndarray:
    """Decode buffers of `downcast` values into one int64 array. `sizes` gives their element counts."""
    arrays = [
        np.frombuffer(buffer, f"u{len(buffer) // size}")
        for buffer, size in zip(buffers, sizes)
    ]
    return np.concatenate(arrays, dtype=np.uint64).view(np.int64)


def packed(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(5) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def unpacked(content: bytes, kind: type) -> np.ndarray:
    uncompressed_size = int.from_bytes(content[:5])
    return np.frombuffer(
        pa.decompress(content[5:], uncompressed_size, "zstd", True), kind
    )


def _zip_columns(*columns: pa.Array) -> pa.Array:
    """Zip the columns into a list array with one list per row."""
    indices = np.arange(len(columns) * len(columns[0]) + 1, dtype=np.int32)
    row_major_indices = indices[:-1].reshape(len(columns), -1).T.ravel()
    return pa.ListArray.from_arrays(
        indices[:: len(columns)], pa.concat_arrays(columns).take(row_major_indices)
    )
