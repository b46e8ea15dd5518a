"""Write pages to WARC archives and read them back, recovering records after corrupt regions.

Tasks stream the files through PyArrow, so a folder may be on any file system that both Spark and
PyArrow can open.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm import warc_format
from tillwatch.llm.corpus import join_decisions
from tillwatch.llm.warc_format import Gap, Record
from tillwatch.operators.skew import join_lookup
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
BATCH_BYTES = 4 << 20

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits. Rows tied for that id, such as duplicate
    rows, are all responses, and a null id is never the smallest. Null html becomes an empty
    payload, a null url becomes `about:blank`, and characters not allowed in a URI are
    percent-encoded. Empty input produces an empty folder.

    Each task writes one archive to a hidden temporary file and then renames it, so a retried task
    overwrites its own output and a failed task leaves nothing visible to readers.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    target.create()
    uri = target.uri
    suffix = ".warc.gz" if compress else ".warc"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        temp_path = f"{path}/_writing-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, None, BATCH_BYTES) as archive:
            for count, row in enumerate(chain([first_row], rows), 1):
                archive.write(
                    warc_format.encode(*_build_record_headers(row, date), compress)
                )
        fs.move(
            temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}{suffix}"
        )
        yield pa.record_batch({"records": [count]})

    counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Read the archives at `path`, returning one row per valid record and one per gap.

    A record is valid if its gzip member, version line, header, length and block digest all pass
    validation. Every row has a `file` and a byte range from `start` to `end`; together the ranges
    cover each file. Records have `fields` and `payload`, while gaps report the failed check in
    `damage`. Records larger than `max_record_bytes` are also reported as gaps. An empty file or
    folder produces no rows.

    Rows from the same gzip member, which may be a whole archive of any size, share its byte range.
    A truncated member yields the records before the truncation, and the remainder is a gap. A
    corrupt member does the same, to within 8 KB of where decompression fails, but only for records
    with a matching block digest. In these cases, as in an uncompressed archive, no checksum covers
    the record headers.

    Files are streamed in parallel. A complete record embedded in the payload of a corrupt
    uncompressed record is indistinguishable from a real one, and is returned.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            fs, file_path = _resolve_filesystem(file)
            with fs.open_input_file(file_path) as archive:
                for entry in warc_format.scan(
                    _ReadAheadBuffer(archive), max_record_bytes
                ):
                    rows.append(_entry_to_row(file, entry))
                    buffered_bytes += (
                        len(rows[-1].get("payload", b"")) + warc_format.READ_BYTES
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.select(F.col("_metadata.file_path").alias("file"))
    return files.mapInArrow(read_partition, from_arrow_schema(ENTRY_SCHEMA))


def salvage_archives(
    spark: SparkSession, path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Scan the archives once, write Parquet to the new folder `output`, and return (records, gaps)."""
    kind = F.when(F.col("damage").isNull(), "record").otherwise("gap")
    entries = read_archives(spark, path).withColumn("kind", kind)
    entries.write.partitionBy("kind").parquet(output)
    stored = spark.read.schema(entries.schema).parquet(output)
    return (
        stored.where(F.col("kind") == "record").drop("kind", "damage"),
        stored.where(F.col("kind") == "gap").select("file", "start", "end", "damage"),
    )


def resolve_captures(entries: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return response and revisit records, resolving each revisit to its original payload.

    Columns: `page_id`, `url`, `record_type`, `refers_to` (the page that a revisit duplicates),
    `payload_bytes`, `payload_digest` and, if `with_payload` is set, `payload`. The payload columns
    are computed from the bytes actually read, so they are null for a revisit whose response is
    missing, as is `refers_to`.
    """
    content_cols = [
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *(["payload"] if with_payload else []),
    ]
    fields = F.col("fields")
    records = materialize(
        entries.where(fields["warc-type"].isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("wanted"),
            F.struct(*content_cols).alias("content"),
        )
    )
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("content")
    candidates = responses.select(
        F.col("record_id").alias("wanted"),
        F.col("page_id").alias("refers_to"),
        "content",
    )
    referenced = join_lookup(
        candidates, revisits.select("wanted").distinct(), ["wanted"], "left_semi"
    )
    lookup = referenced.dropDuplicates(["wanted"]).select(
        "wanted", "refers_to", "content.*"
    )
    page_cols = ["page_id", "url", "record_type"]
    resolved = join_lookup(revisits, lookup, ["wanted"], "left").select(
        *page_cols, *lookup.columns[1:]
    )
    return resolved.union(responses.select(*page_cols, F.lit(None), "content.*"))


class _ReadAheadBuffer:
    """Buffer the scan's many small reads to reduce the number of requests to remote storage."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._start, self._held = 0, b""

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        if not self._start <= offset <= self._start + len(self._held) - length:
            read_size = min(max(length, BATCH_BYTES), self._size - offset)
            self._start, self._held = offset, self._file.read_at(read_size, offset)
        return self._held[offset - self._start : offset - self._start + length]


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original response's id and url to each revisit. Aggregates digests, not payloads."""
    payloads = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    eligible = payloads.where(F.octet_length("payload") >= min_revisit_bytes)
    page_key = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    groups = eligible.groupBy("digest").agg(
        F.min(page_key).alias("first"), F.count("*").alias("pages")
    )
    originals = groups.where(F.col("pages") > 1).select(
        "digest",
        F.col("first.page_id").alias("first_id"),
        F.col("first.url").alias("first_url"),
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    return join_decisions(payloads, originals, ["digest"], "left").withColumns(
        {
            "record_id": _record_id("page_id", "url"),
            "refers_to": F.when(is_revisit, _record_id("first_id", "first_url")),
        }
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic 32-digit hex id, so that a retried task writes identical bytes."""
    return F.md5(F.concat_ws(" ", "digest", page_id_col, F.hex(url_col)))


def _build_record_headers(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<{uuid.UUID(page['record_id'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    http_header = HTTP_HEADER % len(page["payload"])
    if not page["refers_to"]:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{uuid.UUID(page['refers_to'], version=3).urn}>",
        "WARC-Refers-To-Target-URI": quote(page["first_url"], URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _entry_to_row(file: str, entry: Record | Gap) -> dict:
    location = {"file": file, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return location | {"damage": entry.reason}
    return location | {"fields": list(entry.fields.items()), "payload": entry.payload}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
