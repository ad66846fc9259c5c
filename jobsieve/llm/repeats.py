"""Exact substring deduplication: remove all long repeated substrings (Lee et al., ACL 2022).

A corpus-wide suffix array would need one shuffle per symbol of the longest text. Instead, texts are
split into `fragments` and sharded by anchor so that identical windows are co-located. Each shard
builds its own suffix array with `collection_bwt`. A window is a duplicate if the longest common
prefix (LCP) of its suffix and an adjacent suffix covers the whole window.

Fragments are shuffled as hashes until they are known to have candidate matches. To prevent skew,
identical fragments are collapsed to one row with a count, and hot anchors are lengthened until
their groups are small enough. Only documents with candidate fragments or duplicate spans are
shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    first,
    inline,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from jobsieve.llm.arrays import (
    get_byte_buffers,
    listed,
    lengths_to_offsets,
    packed,
    concat_ranges,
    runs,
)
from jobsieve.llm.collection_bwt import SEPARATOR, iter_sorted_suffixes
from jobsieve.llm.fragments import extract_fragments, refine_fragments
from jobsieve.llm.screened_joins import join_with_prefilter, split_by_bitmap
from jobsieve.llm.tables import read_documents, store, store_with_metrics, texts
from jobsieve.llm.tasks import Batches, map_batches, map_groups, numbers
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.joins import lookup_join
from jobsieve.workspace import scratch_folder

FRAGMENTS_PER_TASK = 8192
NARROWING_FACTOR = 16
# Within a shard, each anchor is replaced by this byte (never valid in UTF-8) and a base-128 id.
_ANCHOR_ID_MARKER = 0xFE
_ANCHOR_ID_DIGITS = 3
_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def remove_repeats(
    docs: DataFrame, window: int = 400, spread: int = 96, max_rivals: int = 512
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including those that overlap or share a document. Returns
    ``doc_id``, ``n_bytes`` (the UTF-8 length), the maximal ``removed`` spans (``start``, ``stop``)
    and the ``kept`` bytes, which may contain partial characters next to a removed span.

    ``spread`` limits the windows per fragment, and ``max_rivals`` limits the distinct fragments
    per anchor. Neither affects the result.

    Null text is treated as empty, texts shorter than the window are unchanged, and long texts are
    not truncated. A duplicate row counts as another occurrence of its text. Rows with a null
    ``doc_id`` are dropped, extra columns are ignored, and empty input returns an empty result.
    """
    docs = texts(docs)
    spans = find_repeated_spans(
        docs, window, min(spread, (window + 1) // 2), max_rivals
    )
    sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias("spans")
    spans = store(spans.groupBy("doc_id").agg(sorted_spans))

    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    binary_docs = docs.select(
        "doc_id", n_bytes, col("text").cast("binary").alias("kept")
    )
    unmatched, candidates = split_by_bitmap(binary_docs, spans, "doc_id")
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_SCHEMA}, kept binary"
    deduped = map_batches(
        lookup_join(candidates, spans, ["doc_id"]), _remove_spans, schema
    )
    return deduped.unionByName(
        unmatched.withColumn("removed", array().cast(_SPANS_SCHEMA))
    )


def find_repeated_spans(
    docs: DataFrame, window: int, spread: int, max_rivals: int
) -> DataFrame:
    """Return the spans (``doc_id``, ``start``, ``stop``) of repeated windows. Spans may overlap."""
    fragments = store(extract_fragments(docs, window, spread))
    shared = (
        fragments.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    fragments = store(
        lookup_join(fragments, shared.select("anchor"), ["anchor"], "left_semi")
    )
    spans = []
    while True:
        distinct_fragments = store(_deduplicate_fragments(fragments, window))
        duplicates = distinct_fragments.filter("copies > 1").select("anchor", "digest")
        duplicates = lookup_join(
            fragments, duplicates, ["anchor", "digest"], "left_semi"
        )
        spans.append(duplicates.select("doc_id", "start", "stop"))

        candidates = _filter_shared_anchors(distinct_fragments)
        if "bytes" not in candidates.columns:
            candidates = _with_bytes(candidates, docs)
        within_limit = col("rivals") <= max_rivals
        candidates, counts = store_with_metrics(
            candidates, fit=count_if(within_limit), rest=count_if(~within_limit)
        )
        spans.append(
            _find_spans_by_suffix_array(
                candidates.filter(within_limit), counts["fit"], window, spread
            )
        )
        if not counts["rest"]:
            return reduce(DataFrame.union, spans)
        spread = max(1, spread // NARROWING_FACTOR)
        fragments = refine_fragments(candidates.filter(~within_limit), window, spread)


def _deduplicate_fragments(fragments: DataFrame, window: int) -> DataFrame:
    """Keep one occurrence of each distinct fragment, summing ``copies`` across its duplicates."""
    keys = ["anchor", "digest"]
    other_columns = [
        name for name in fragments.columns if name not in (*keys, "copies", "stop")
    ]
    deduped = fragments.groupBy(keys).agg(
        F.sum("copies").alias("copies"),
        *(first(name).alias(name) for name in other_columns),
    )
    return deduped.withColumn("stop", col("start") + col("windows") + window - 1)


def _filter_shared_anchors(fragments: DataFrame) -> DataFrame:
    """Keep distinct fragments that share an anchor, adding the group size as ``rivals``.

    Anchors are skipped if all their fragments are already known to be exact duplicates.
    """
    anchors = fragments.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies")
    )
    anchors = anchors.toDF("anchor", "rivals", "fewest").filter(
        "rivals > 1 AND fewest = 1"
    )
    return lookup_join(fragments, anchors.drop("fewest"), ["anchor"], "inner")


def _with_bytes(fragments: DataFrame, docs: DataFrame) -> DataFrame:
    by_doc = store(
        fragments.groupBy("doc_id").agg(collect_list(struct("*")).alias("wanted"))
    )
    sources = with_computed_columns(
        join_with_prefilter(docs, by_doc, "doc_id"), source=col("text").cast("binary")
    )
    fragment_bytes = substring("source", col("start") + 1, col("stop") - col("start"))
    enriched = sources.select("source", inline("wanted")).withColumn(
        "bytes", fragment_bytes
    )
    # Different texts may share a doc_id, so use the digest to select the right one.
    return enriched.filter(xxhash64("bytes") == col("digest")).drop("source")


def _find_spans_by_suffix_array(
    fragments: DataFrame, count: int, window: int, spread: int
) -> DataFrame:
    spark = fragments.sparkSession
    fs, folder = scratch_folder(spark).hadoop()
    folder_uri = fs.makeQualified(folder).toUri().toString()
    search = partial(_search_shard, window=window, spread=spread, folder_uri=folder_uri)
    n_tasks = max(spark.sparkContext.defaultParallelism, count // FRAGMENTS_PER_TASK)
    shards = fragments.select("anchor", "doc_id", "start", "lead", "bytes")
    return store(
        map_groups(
            shards, "anchor", search, "doc_id bigint, start int, stop int", n_tasks
        )
    )


@contextmanager
def _task_attempt_folder(folder_uri: str) -> Iterator[FileSystem]:
    """Yield a unique temporary subdirectory so that task attempts never share files."""
    fs, path = FileSystem.from_uri(f"{folder_uri}/suffixes-{uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


def _search_shard(
    shard: pa.RecordBatch, window: int, spread: int, folder_uri: str
) -> Iterator:
    text, offsets = _build_string_collection(shard, anchor_bytes=window - spread + 1)
    is_repeated = np.zeros(len(text) + 1, bool)
    prev_suffix = 0
    with _task_attempt_folder(folder_uri) as scratch_fs:
        for chunk in iter_sorted_suffixes(text, scratch_fs):
            suffixes = np.append(prev_suffix, chunk["suffix"])
            matches = np.flatnonzero(chunk["lcp"] >= spread + _ANCHOR_ID_DIGITS)
            is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
            prev_suffix = suffixes[-1]
    starts, lengths = runs(is_repeated)
    starts, lengths = starts[is_repeated[starts]], lengths[is_repeated[starts]]
    fragment_idx = np.searchsorted(offsets, starts) - 1
    doc_ids, fragment_starts = numbers(shard, "doc_id", "start")
    starts += fragment_starts[fragment_idx] - offsets[fragment_idx] - 1
    yield doc_ids[fragment_idx], starts, starts + lengths - 1 + window


def _build_string_collection(
    shard: pa.RecordBatch, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated fragments and their offsets, with anchors dictionary-encoded.

    Short anchor ids eliminate most suffix-sorting rounds. Every window contains its entire anchor,
    so two windows are equal if and only if their encoded forms are equal.
    """
    data, offsets = get_byte_buffers(shard["bytes"])
    (lead_lengths,) = numbers(shard, "lead")
    anchor_starts = offsets[:-1] + lead_lengths
    n_rows = shard.num_rows
    anchors = np.lib.stride_tricks.sliding_window_view(data, anchor_bytes)[
        anchor_starts
    ]
    anchor_ids = (
        packed(anchors.ravel(), np.arange(n_rows + 1) * anchor_bytes)
        .dictionary_encode()
        .indices
    )

    tail_lengths = np.diff(offsets) - lead_lengths - anchor_bytes
    bounds = lengths_to_offsets(1 + lead_lengths + 1 + _ANCHOR_ID_DIGITS + tail_lengths)
    text = np.full(bounds[-1], SEPARATOR, np.uint8)
    marker_idx = bounds[:-1] + 1 + lead_lengths
    text[concat_ranges(bounds[:-1] + 1, lead_lengths)] = data[
        concat_ranges(offsets[:-1], lead_lengths)
    ]
    text[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = data[
        concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
    ]
    text[marker_idx] = _ANCHOR_ID_MARKER
    for digit in range(_ANCHOR_ID_DIGITS):
        text[marker_idx + 1 + digit] = anchor_ids.to_numpy() >> 7 * digit & 127
    return text, bounds


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    """Merge each document's sorted spans and remove them from its text, vectorised per batch."""
    for batch in batches:
        data, offsets = get_byte_buffers(batch["kept"])
        spans, row_idx = (
            batch["spans"].flatten(),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        starts, stops = (
            np.minimum(
                spans.field(name).to_numpy() + offsets[row_idx], offsets[row_idx + 1]
            )
            for name in ("start", "stop")
        )
        stops = np.maximum.accumulate(stops)
        run_starts, lengths = runs(
            row_idx, np.cumsum(starts > np.append(0, stops)[:-1])
        )
        row_idx, starts, stops = (
            row_idx[run_starts],
            starts[run_starts],
            stops[run_starts + lengths - 1],
        )

        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        bounds = [
            (bound - offsets[row_idx]).astype(np.int32) for bound in (starts, stops)
        ]
        removed = listed(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), span_offsets
        )
        kept_ranges = zip(np.append(0, stops), np.append(starts, len(data)))
        kept_bytes = np.concatenate([data[start:stop] for start, stop in kept_ranges])
        kept_offsets = offsets - lengths_to_offsets(stops - starts)[span_offsets]
        yield batch["doc_id"], batch["n_bytes"], removed, packed(
            kept_bytes, kept_offsets
        )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate text each document contains, with a checksum of the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
