"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Lines are identified by a 64-bit hash, so exact duplicates share an ID. Their `minhash` band keys
are shuffled as packed arrays to find the LSH buckets with at least two distinct lines, and text is
fetched only for those lines. Candidate pairs within a bucket are verified by exact Jaccard
similarity, and `union_find` merges the resulting edges into connected components.

A bucket too large for one task is split into chunks. Each chunk is first verified together with the
bucket's leader (its minimum line hash), which connects a cluster of near-duplicates in linear time.
Chunks are then compared pairwise, unless both are already in one component, so no edge that affects
the components is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jobsieve.llm.arrays import (
    packed,
    concat_ranges,
    find_run_starts,
    runs,
    scale_hashes,
    slice_by_weight,
    unpack_arrays,
)
from jobsieve.llm.minhash import MinHash
from jobsieve.llm.screened_joins import split_by_bitmap
from jobsieve.llm.tables import read_documents, store, store_with_metrics, texts
from jobsieve.llm.tasks import Batches, iter_groups, map_batches, map_groups, numbers
from jobsieve.llm.union_find import (
    POINTERS_SCHEMA,
    find_roots,
    union_edges,
    merge_links,
    with_root,
)
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.joins import lookup_join
from jobsieve.workspace import create_empty_df

BYTES_AT_ONCE = 1 << 17
BAND_KEYS_PER_SHARD = 1 << 19
# The band keys are larger than the texts, so they are shuffled in passes, each freed before the
# next. Every pass rehashes the lines.
MAX_PASSES = 2
_LOW_32_BITS_MASK = (1 << 32) - 1


def find_duplicate_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_size: int = 128
) -> DataFrame:
    """Find all but the first line, by ``doc_id`` and position, in each component of similar lines.

    Returns ``doc_id`` and ``removed``, the zero-based line numbers, for each document that has
    duplicates; pass the result to `remove_lines` to drop them. Buckets with more than
    ``chunk_size`` lines are split into chunks.

    Texts are split on line feeds. Blank lines are always kept, so null and empty texts are
    unaffected. A line shorter than a shingle only matches exact duplicates, and long lines are not
    truncated. Duplicate rows count as one document, rows with a null ``doc_id`` and extra columns
    are ignored, and empty input returns no rows.
    """
    occurrences, metrics = store_with_metrics(
        _lines(docs).drop("text"), lines=count("*")
    )
    roots = find_line_components(docs, metrics["lines"], minhash, chunk_size)
    occurrences = store(with_root(occurrences, roots, "line", "component").drop("line"))
    position = struct("doc_id", "line_no")
    components = occurrences.groupBy("component").agg(F.min(position), count("*"))
    components = components.toDF("component", "first", "size")
    duplicates = lookup_join(
        occurrences, components.filter("size > 1"), ["component"], "inner"
    )
    duplicates = duplicates.filter(position != col("first")).groupBy("doc_id")
    return store(duplicates.agg(sort_array(collect_set("line_no")).alias("removed")))


def remove_lines(
    docs: DataFrame, removals: DataFrame, drop_emptied: bool = False
) -> DataFrame:
    """Remove the lines listed in ``removed`` from each document, preserving all columns.

    Rows with a null ``doc_id`` are dropped, and ``n_chars`` is updated if present. With
    ``drop_emptied``, documents left with only blank lines after removal are also dropped.
    """
    df = docs.filter(col("doc_id").isNotNull())
    df = df.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    unmatched, candidates = split_by_bitmap(df, removals, "doc_id")
    df = with_computed_columns(
        lookup_join(candidates, removals, ["doc_id"]), lines=split("row.text", "\n")
    )
    remaining = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    text = array_join(transform(remaining, lambda line_no: get("lines", line_no)), "\n")
    df = with_computed_columns(df, shortened=text)
    if drop_emptied:
        df = df.filter(col("shortened").isNull() | _is_non_blank("shortened"))
    row = col("row").withField("text", coalesce("shortened", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(length("shortened"), "row.n_chars"))
    return df.select(row.alias("row")).select("row.*").union(unmatched.select("row.*"))


def _is_non_blank(text_col: str) -> Column:
    """Check for any non-whitespace character, testing the first character as a fast path."""
    return (F.ascii(text_col) > 0x20) | col(text_col).rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``line_no``, ``text`` and its hash ``line`` for each non-blank line."""
    lines = posexplode(split("text", "\n")).alias("line_no", "text")
    lines = texts(docs).select("doc_id", lines).filter(_is_non_blank("text"))
    return lines.withColumn("line", xxhash64("text"))


def find_line_components(
    docs: DataFrame, num_lines: int, minhash: MinHash, chunk_size: int
) -> DataFrame:
    """Map similar lines' hashes to component roots with `find_roots`; ``num_lines`` is an estimate."""
    members = _build_lsh_buckets(docs, num_lines, minhash)
    num_chunks = ceil(count("*") / chunk_size).alias("shares")
    bucket_stats = members.groupBy("bucket").agg(
        num_chunks, F.min("line").alias("leader")
    )
    oversized, metrics = store_with_metrics(
        bucket_stats.filter("shares > 1"), buckets=count("*")
    )
    members = lookup_join(members, oversized, ["bucket"])
    roots = find_roots(_verify_candidates(_build_leader_groups(members), docs, minhash))
    if not metrics["buckets"]:
        return roots
    members = members.filter(col("shares").isNotNull()).select("bucket", "line")
    members = store(with_root(members, roots, "line", "root"))
    return merge_links(
        roots,
        _verify_candidates(_build_unresolved_tiles(members, chunk_size), docs, minhash),
    )


def _build_lsh_buckets(docs: DataFrame, num_lines: int, minhash: MinHash) -> DataFrame:
    """Materialise distinct ``(bucket, line)`` rows for buckets with at least two distinct lines."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    min_shards = num_lines * minhash.bands // BAND_KEYS_PER_SHARD
    num_passes = max(1, min(MAX_PASSES, min_shards // cores))
    shards, members = max(cores, min_shards), []
    for pass_idx in range(num_passes):
        shard_range = range(
            shards * pass_idx // num_passes, shards * (pass_idx + 1) // num_passes
        )
        partition_keys = partial(
            _partition_band_keys, minhash=minhash, shards=shards, served=shard_range
        )
        schema = "shard bigint, tags binary, lines binary"
        bands = map_batches(_lines(docs).select("line", "text"), partition_keys, schema)
        collisions = map_groups(
            bands,
            "shard",
            _find_bucket_collisions,
            "bucket bigint, line bigint",
            len(shard_range),
        )
        members.append(store(collisions.distinct()))
    return reduce(DataFrame.union, members)


def _partition_band_keys(
    batches: Batches, minhash: MinHash, shards: int, served: range
) -> Iterator[tuple]:
    """Partition band keys by shard, yielding only the shards in ``served``.

    A bucket is identified by its shard number (the high 32 bits of ``shard``) and a 32-bit tag.
    """
    for batch in batches:
        _, unique_idx = np.unique(batch["line"].to_numpy(), return_index=True)
        lengths = pc.utf8_length(batch["text"]).to_numpy()
        unique_idx = unique_idx[lengths[unique_idx] >= minhash.shingle_chars]
        if not len(unique_idx):
            continue
        batch = batch.take(unique_idx)
        parts = slice_by_weight(
            lengths[unique_idx] + minhash.bands * minhash.rows, BYTES_AT_ONCE
        )
        keys = np.concatenate(
            [minhash.band_keys(batch["text"][part]) for part in parts]
        ).ravel()
        shard = scale_hashes(keys, shards)
        in_range = np.flatnonzero((shard >= served.start) & (shard < served.stop))
        if not len(in_range):
            continue
        order = in_range[np.argsort(keys[in_range])]
        keys, lines = keys[order], batch["line"].to_numpy()[order // minhash.bands]

        # Salt hot buckets to avoid shard skew. Two lines stay unsalted so their shard still sees
        # the collision. The rest are salted only if there are at least two, so they collide too.
        _, sizes = runs(keys)
        is_salted = (concat_ranges(0, sizes) >= 2) & np.repeat(sizes >= 4, sizes)
        shard = scale_hashes(keys, shards) << 32 | is_salted * (
            lines.sum() & _LOW_32_BITS_MASK
        )
        order = np.argsort(is_salted, kind="stable")
        offsets = np.append(find_run_starts(shard[order]), len(order))
        columns = (
            packed(values[order], offsets) for values in (keys.astype(np.uint32), lines)
        )
        yield shard[order[offsets[:-1]]], *columns


def _find_bucket_collisions(batch: pa.RecordBatch) -> Iterator[tuple]:
    for shard in iter_groups(batch, "shard"):
        tags = unpack_arrays(shard["tags"], np.uint32)
        lines = unpack_arrays(shard["lines"], np.int64)
        order = np.argsort(tags)
        tags, lines = tags[order], lines[order]
        starts, sizes = runs(tags)
        collisions = np.flatnonzero((tags[1:] == tags[:-1]) & (lines[1:] != lines[:-1]))
        bucket_idx = np.unique(np.searchsorted(starts, collisions, "right") - 1)
        members = concat_ranges(starts[bucket_idx], sizes[bucket_idx])
        yield tags[members] | np.int64(
            shard["shard"][0].as_py() & ~_LOW_32_BITS_MASK
        ), lines[members]


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group the ``lines`` of each chunk with its bucket's leader (the minimum line hash).

    Different bands mostly produce the same candidates. Chunks with the same minimum hash (at most
    one per band) are therefore verified as one group, so each text is shuffled only once for them.
    """
    chunks = members.groupBy(
        "bucket", "leader", pmod("line", "shares").alias("share")
    ).agg(
        array_compact(array_union(collect_set("line"), array("leader"))).alias("lines")
    )
    merged = array_distinct(flatten(collect_set("lines")))
    return chunks.groupBy(array_min("lines"), "share").agg(merged.alias("lines"))


def _build_unresolved_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Collect ``lines`` for each chunk pair in a bucket, unless both are in its largest component."""
    components = members.groupBy("bucket", "root").count()
    main_size = F.max("count")
    other_size = F.sum("count") - F.max("count")
    buckets = components.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("main"),
        ceil(main_size / chunk_size).alias("inner"),
        ceil(other_size / chunk_size).alias("outer"),
    )
    members = lookup_join(
        members, store(buckets.filter("`outer` > 0")), ["bucket"], "inner"
    )
    # Chunks of the main component have negative IDs and are only paired with chunks outside it.
    is_main = col("root") == col("main")
    chunk_id = when(is_main, -1 - pmod("line", "inner")).otherwise(
        pmod("line", "outer")
    )
    paired_ids = sequence(when(is_main, 0).otherwise(-col("inner")), col("outer") - 1)
    tiles = members.withColumn("other", explode(paired_ids))
    tiles = tiles.groupBy(
        "bucket", least(chunk_id, "other"), greatest(chunk_id, "other")
    )
    return tiles.agg(collect_set("line").alias("lines"))


def _verify_candidates(
    groups: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a spanning forest of the pairs in each group that meet the Jaccard threshold."""
    groups = groups.select(sort_array("lines").alias("lines")).distinct()
    members = groups.select(
        xxhash64("lines").alias("group"), explode("lines").alias("line")
    )
    members, metrics = store_with_metrics(members, members=count("*"))
    if not metrics["members"]:
        return create_empty_df(docs.sparkSession, POINTERS_SCHEMA)
    # Use a plain join instead of `lookup_join` so it shares one shuffle with the deduplication.
    _, candidates = split_by_bitmap(
        _lines(docs).select("line", "text"), members, "line"
    )
    members = candidates.dropDuplicates(["line"]).join(members, "line")

    def build_forest(batch: pa.RecordBatch) -> Iterator[tuple]:
        group_ids, lines = numbers(batch, "group", "line")
        line_texts = batch["text"].to_pylist()
        forests = []
        for start, size in zip(*runs(group_ids)):
            shingle_sets = [
                minhash.shingle_set(text) for text in line_texts[start : start + size]
            ]
            edges = [
                lines[start + indices]
                for indices in minhash.similar_pairs(shingle_sets)
            ]
            forests.append(union_edges(*edges) if len(edges[0]) > 4 * size else edges)
        yield union_edges(*np.hstack(forests))

    return map_groups(members, "group", build_forest, POINTERS_SCHEMA)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    docs = texts(read_documents(spark, data_dir)).withColumn(
        "n_bytes", octet_length("text")
    )
    removed_bytes = col("n_bytes") - octet_length("text")
    return remove_lines(docs, find_duplicate_lines(docs)).withColumn(
        "removed_bytes", removed_bytes
    )
