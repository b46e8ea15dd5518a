"""Find and remove exact and near-duplicate passages across documents using compact windows.

Computing a min-hash for every passage is too expensive. However, in the Cartesian tree of a text's
token hashes, all passages that lie in a node's subtree and contain the node have its hash as their
min-hash. Such a group is a compact window (Peng, Wang and Deng, 2023), and a text has only about
2 * word count / passage length of them. Here, tokens are word shingles. The steps are:

1. For each hash function, link every compact window to the first one with the same min-hash.
2. Join the linked intervals. Passages on which enough hashes agree become candidates.
3. Verify each candidate passage by its exact Jaccard similarity.
4. A passage that is the first occurrence of too few of its min-hashes can't be a candidate for its
   duplicates. If it has no earlier match either, match it to them by a hash of all its words.
5. An unmatched passage may still be similar to a later occurrence. Any match must contain one of
   its rarest shingles, so compare it with their distinct earlier occurrences until one matches or
   none remain.

No exact or near duplicate is missed. Exact duplicates are never expanded into pairs, and a passage
with too many unseen shingles needs no comparisons in step 5, however common its other shingles are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm import passage_tasks as tasks
from tillwatch.llm import shingle_tasks, window_tasks
from tillwatch.llm.corpus import (
    KEY_COLUMN,
    ROW_COLUMN,
    document_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from tillwatch.llm.ordering import merge_spans
from tillwatch.llm.packing import MESSAGE_SCHEMA
from tillwatch.llm.passage_tasks import BLOCK_WORDS, PassageSearch
from tillwatch.operators.ordered import partition_by_range, running_totals
from tillwatch.operators.skew import HotKeys, Lookup, join_lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Target bucket size for first-occurrence lookups, and the word size used to estimate window counts.
WINDOWS_PER_BUCKET = 250_000
BYTES_PER_WORD = 6
# A document, its source, and the word offset of the shared text (source minus document position).
ALIGNMENT_COLUMNS = ["doc_id", "source_doc_id", "shift"]
# Approximate limit on the requests one task serves for a single source block (about 2 KB).
REQUESTS_PER_TASK = 20_000
# Bytes of text per shingle-counting bucket, and a minimum bucket count to keep tasks balanced.
BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 1024
# Occurrences of a shingle to try in the first round, and the multiplier for each later round.
CANDIDATE_GROWTH_FACTOR = 8
# Minimum bits per probed shingle in the bitmap filter, which is capped at 16 MB.
BITMAP_BITS_PER_SHINGLE = 32
MOST_SCREEN_BITS = 1 << 27
# A shingle that any match must contain, and the bounds that its occurrence must satisfy.
PROBE_COLUMNS = ["shingle", "most", "lacks"]
SPAN_COLUMNS = [*ALIGNMENT_COLUMNS, "start", "end", "similarity"]


def compact_windows(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return the compact windows of each document for each hash function.

    Columns: `doc_id`, `min_hash`, and the shingle positions `left`, `centre` and `right`. Every
    shingle range between `left` and `right` that contains `centre` has that min-hash. Windows
    shorter than a passage are omitted.
    """
    schema = "doc_id long, min_hash long, left int, centre int, right int"
    return _select_texts(documents).mapInArrow(
        partial(tasks.compact_windows, search), schema
    )


def find_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return each word span that duplicates a span in a document with a smaller id.

    Columns: `doc_id`, `start`, `end`, `source_doc_id`, `source_start`, and the minimum `similarity`
    of the passages in the span. Word offsets are zero-based and end-exclusive. Spans may overlap.

    Null, empty and short texts have no passages, and repeats within one document aren't reported.
    Rows with a null id are dropped and duplicate rows count once. If different texts share an id,
    only the one with the lowest hash is searched, since spans would otherwise be ambiguous.
    """
    return _find_repeats(_deduplicate_by_id(documents), search)


def shared_spans(repeats: DataFrame) -> DataFrame:
    """Merge both sides of `find_repeated_passages` matches into maximal spans per document and source.

    Spans with `is_repeat` set reference their source and may overlap spans from other sources.
    The rest are source spans, which reference their own document.
    """
    repeat_spans = repeats.select(
        "doc_id", "start", "end", "source_doc_id", "similarity", F.lit(True)
    )
    source_end = F.col("source_start") + F.col("end") - F.col("start")
    source_spans = repeats.select(
        "source_doc_id",
        "source_start",
        source_end,
        "source_doc_id",
        F.lit(1.0),
        F.lit(False),
    )
    all_spans = (
        repeat_spans.union(source_spans)
        .toDF(*repeat_spans.columns[:-1], "is_repeat")
        .distinct()
    )
    min_similarity = F.min("similarity").alias("similarity")
    return merge_spans(
        all_spans, ["doc_id", "is_repeat", "source_doc_id"], min_similarity
    )


def remove_repeats(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return all rows with the spans from `find_repeated_passages` removed from their text.

    Whitespace after a span is removed with it. Everything else, including null text, is unchanged.
    """
    deduplicated = _deduplicate_by_id(documents)
    spans_by_doc = merge_spans(_find_repeats(deduplicated, search), ["doc_id"]).groupBy(
        "doc_id"
    )
    bounds = F.flatten(F.collect_list(F.array("start", "end")))
    doc_bounds = spans_by_doc.agg(F.sort_array(bounds).alias("edges"))
    bounds_by_key = (
        deduplicated.select("doc_id", document_key())
        .join(doc_bounds, "doc_id")
        .drop("doc_id")
    )

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(tasks.cut_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    joined = join_lookup(
        pack_rows(documents, document_key()), bounds_by_key, [KEY_COLUMN], "left"
    )
    return unpack_rows(
        joined,
        text=remove_spans(F.col(f"{ROW_COLUMN}.text").cast("binary"), "edges").cast(
            "string"
        ),
    )


def _find_repeats(documents: DataFrame, search: PassageSearch) -> DataFrame:
    total_bytes = (
        _select_texts(documents).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    candidates = materialize(
        _candidate_spans_from_minhash(documents, total_bytes, search)
    )
    unmatched_count = F.sum(F.size("unmatched_starts")).alias("unmatched")
    verified, metrics = materialize_with_metrics(
        _verify_candidates(documents, candidates, search), unmatched_count
    )
    unmatched_windows = partial(window_tasks.unmatched, search)
    exact_matches = _align_windows(
        verified.drop("spans"), unmatched_windows, metrics["unmatched"] or 0, agreeing=1
    )
    exact_spans = exact_matches.withColumnRenamed("stop", "end").withColumn(
        "similarity", F.lit(1.0)
    )
    verified_spans = verified.select("doc_id", F.inline("spans")).select(SPAN_COLUMNS)
    matched_spans = materialize(verified_spans.unionByName(exact_spans))
    all_spans = reduce(
        DataFrame.union,
        _find_remaining_matches(documents, total_bytes, matched_spans, search),
        matched_spans,
    )
    source_start = (F.col("start") + F.col("shift")).alias("source_start")
    return materialize(
        all_spans.select(
            "doc_id", "start", "end", "source_doc_id", source_start, "similarity"
        )
    )


def _find_remaining_matches(
    documents: DataFrame, size: int, matched_spans: DataFrame, search: PassageSearch
) -> Iterator[DataFrame]:
    """Yield spans for passages outside `matched_spans` that are near duplicates of earlier ones.

    Occurrences are checked in exponentially growing batches, so a passage in a large duplicate
    cluster stops at an early match instead of being compared with every member.
    """
    candidate_texts = materialize(_find_candidate_texts(documents, size, search))
    spans_by_doc = matched_spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    probes = materialize(
        candidate_texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
            partial(shingle_tasks.probes, search),
            from_arrow_schema(shingle_tasks.PROBES_SCHEMA),
        )
    )
    occurrences = materialize(_rank_occurrences(candidate_texts, probes, search))
    probes = probes.select(
        "doc_id", "centre", "starts", F.xxhash64(*PROBE_COLUMNS).alias("key")
    )
    batch_start = 0
    rank = F.col("rank")
    is_earlier = F.col("source_doc_id") < F.col("doc_id")
    while True:
        next_occurrences = occurrences.where(rank == batch_start).select(
            "key", "source_doc_id"
        )
        active_probes = (
            join_lookup(probes, next_occurrences, ["key"])
            .where(is_earlier)
            .drop("source_doc_id")
        )
        probes, metrics = materialize_with_metrics(
            active_probes, F.count("*").alias("probes")
        )
        if not metrics["probes"]:
            return
        batch_end = max(batch_start, 1) * CANDIDATE_GROWTH_FACTOR
        batch = occurrences.where((rank >= batch_start) & (rank < batch_end))
        pairs = join_lookup(probes, batch, ["key"]).where(is_earlier)
        candidates = materialize(_candidate_spans_from_probes(probes, pairs, search))
        verified = materialize(
            _verify_candidates(
                candidate_texts, candidates, search, tasks.verify_realigned
            )
        )
        yield verified.select("doc_id", F.inline("spans")).select(SPAN_COLUMNS)

        joined = probes.join(verified.select("doc_id", "unmatched_starts"), "doc_id")
        remaining = joined.withColumn(
            "starts", F.array_intersect("unmatched_starts", "starts")
        )
        probes = remaining.where(F.size("starts") > 0).drop("unmatched_starts")
        batch_start = batch_end


def _find_candidate_texts(
    documents: DataFrame, size: int, search: PassageSearch
) -> DataFrame:
    """Return the texts that could be on either side of a match, with their shingle `levels`."""
    texts = _select_texts(documents)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    num_buckets = max(size // BYTES_PER_BUCKET, MIN_BUCKETS)
    requests = texts.mapInArrow(
        partial(shingle_tasks.ask, search, num_buckets), message_schema
    )
    responses = requests.groupBy("bucket").applyInArrow(
        shingle_tasks.answer, message_schema
    )

    def read_responses(table: pa.Table) -> pa.Table:
        return shingle_tasks.read_responses(search, table)

    levels = responses.groupBy("group").applyInArrow(
        read_responses, from_arrow_schema(shingle_tasks.LEVELS_SCHEMA)
    )
    return join_lookup(texts, levels, ["doc_id"])


def _rank_occurrences(
    candidate_texts: DataFrame, probes: DataFrame, search: PassageSearch
) -> DataFrame:
    """Rank the eligible occurrences of each probe `key` from 0, keeping the first of any duplicates."""
    limits = F.collect_set(F.struct("most", "lacks")).alias("limits")
    probed_shingles = Lookup.store(
        probes.groupBy("shingle").agg(limits, F.max("doc_id").alias("latest"))
    )
    postings = candidate_texts.mapInArrow(
        partial(shingle_tasks.holders, search, _build_bitmap_filter(probed_shingles)),
        from_arrow_schema(shingle_tasks.POSTINGS_SCHEMA),
    )
    probed_postings = join_lookup(postings, probed_shingles, ["shingle"]).where(
        "doc_id < latest"
    )
    eligible = probed_postings.select("*", F.inline("limits")).where(
        "fewest <= most AND lacks <= may_lack"
    )
    deduplicated = eligible.groupBy(
        F.xxhash64(*PROBE_COLUMNS).alias("key"), "context"
    ).agg(F.min(F.struct("doc_id", "centre")).alias("first"), F.lit(1).alias("holders"))
    partitioned = partition_by_range(
        materialize(deduplicated.drop("context")), "key", "first"
    )
    return running_totals(partitioned, ["key"], "first", before=["holders"]).selectExpr(
        "key",
        "first.doc_id AS source_doc_id",
        "first.centre AS place",
        "holders_before AS rank",
    )


def _build_bitmap_filter(probed_shingles: Lookup) -> np.ndarray:
    """Build a bitmap of the probed shingles to prefilter the join, with no false negatives."""
    num_bits = min(
        1 << (BITMAP_BITS_PER_SHINGLE * (probed_shingles.count + 1)).bit_length(),
        MOST_SCREEN_BITS,
    )
    cells = probed_shingles.rows.groupBy(
        F.expr(f"shiftright(shingle & {num_bits - 1}, 6) AS cell")
    )
    cell_masks = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _candidate_spans_from_probes(
    probes: DataFrame, pairs: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return spans around each probe-occurrence pair, plus unmatched passages with a null source."""
    candidates = pairs.selectExpr(
        "doc_id",
        "source_doc_id",
        "place - centre AS shift",
        f"centre - {search.passage_shingles - 1} AS start",
        "centre + 1 AS end",
    )
    unmatched = probes.select("doc_id", F.explode("starts").alias("start"))
    all_spans = candidates.unionByName(
        unmatched.withColumn("end", F.col("start") + 1), True
    )
    return merge_spans(all_spans, ALIGNMENT_COLUMNS).withColumnRenamed("end", "stop")


def _candidate_spans_from_minhash(
    documents: DataFrame, size: int, search: PassageSearch
) -> DataFrame:
    """Link the compact windows of `size` bytes of text and join intervals across hash functions.

    A span with a source is a candidate: enough hashes align its passages to the same position.
    In a span with a null source, each passage is the first occurrence of too few min-hashes to
    reach that threshold.
    """
    estimated_windows = (
        2 * search.hashes * size // (BYTES_PER_WORD * (search.passage_shingles + 1))
    )
    min_seen_hashes = search.hashes - search.agreeing_hashes + 1
    window_generator = partial(window_tasks.min_hashed, search)
    return _align_windows(
        _select_texts(documents),
        window_generator,
        estimated_windows,
        search.agreeing_hashes,
        min_seen_hashes,
    )


def _align_windows(
    rows: DataFrame,
    window_generator: window_tasks.WindowGenerator,
    count: int,
    agreeing: int,
    min_seen_hashes: int | None = None,
) -> DataFrame:
    """Align windows with their first occurrences and return the `window_tasks.stretches` spans.

    One shuffle sends the keys to their buckets, and another returns the responses to the documents.
    `count` is an estimate of the number of windows. It only sizes the buckets and doesn't affect
    the result.
    """
    num_buckets = max(count // WINDOWS_PER_BUCKET, MIN_BUCKETS)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    requests = rows.mapInArrow(
        partial(window_tasks.ask, window_generator, num_buckets), message_schema
    )
    responses = requests.groupBy("bucket").applyInArrow(
        window_tasks.answer, message_schema
    )

    def read_responses(table: pa.Table) -> pa.Table:
        return window_tasks.stretches(agreeing, min_seen_hashes, table)

    return responses.groupBy("group").applyInArrow(
        read_responses, from_arrow_schema(window_tasks.MATCH_SPANS_SCHEMA)
    )


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    search: PassageSearch,
    verify_fn: Callable = tasks.verify,
) -> DataFrame:
    """Join each document to the source blocks it needs and compare their words.

    Sources are shuffled as blocks, so a long source isn't copied in full for every document that
    quotes it. To avoid skew, requests for hot blocks are salted, as are requests with no source,
    which all have a null join key.
    """
    first_block, last_block = (
        F.expr(f"({position} + shift) div {BLOCK_WORDS}")
        for position in ("start", "stop - 1")
    )
    by_block = candidates.withColumn(
        "block", F.explode_outer(F.sequence(first_block, last_block))
    )
    requests = by_block.groupBy("doc_id", "source_doc_id", "block").agg(
        F.collect_list(F.struct("start", "stop", "shift")).alias("stretches")
    )
    block_ids = (
        by_block.select(F.col("source_doc_id").alias("doc_id"), "block")
        .dropna()
        .distinct()
    )
    block_ids_by_doc = block_ids.groupBy("doc_id").agg(
        F.collect_list("block").alias("blocks")
    )
    blocks = join_lookup(
        _select_texts(documents), block_ids_by_doc, ["doc_id"]
    ).mapInArrow(
        partial(tasks.cut_blocks, search), from_arrow_schema(tasks.BLOCK_SCHEMA)
    )
    hot_keys = HotKeys(by_block, ["source_doc_id", "block"], REQUESTS_PER_TASK)
    requests_by_doc = hot_keys.join(hot_keys.salted(requests), blocks, "left").groupBy(
        "doc_id"
    )
    work_items = requests_by_doc.agg(
        F.collect_list(F.struct("source_doc_id", "block", "words", "stretches")).alias(
            "work"
        )
    )
    candidate_texts = join_lookup(
        _select_texts(documents), candidates.select("doc_id").distinct(), ["doc_id"]
    )
    return candidate_texts.join(work_items, "doc_id").mapInArrow(
        partial(verify_fn, search), from_arrow_schema(tasks.VERIFIED_SCHEMA)
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    rows = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return deduplicate_by_key(
        rows, F.col("doc_id"), rows.select(F.col("doc_id").alias(KEY_COLUMN))
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
