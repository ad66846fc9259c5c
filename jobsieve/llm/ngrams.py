"""Count the word n-grams of a corpus to build a vocabulary and a `frequency_filter`.

N-grams are pre-aggregated map-side and shuffled as packed arrays, so a frequent word costs one
entry per batch. The number of shards scales with corpus size, which bounds the data merged per task.

With very many shards, each batch would emit tiny rows, and a hot key's shard would receive data
from every batch. In that case aggregation has two stages: counts are first shuffled into fewer,
wider key ranges and summed in a streaming pass, then shuffled to their final shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    length,
    octet_length,
    spark_partition_id,
)
from xxhash import xxh64_intdigest

from jobsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    count_values,
    get_byte_buffers,
    listed,
    mix_hashes,
    packed,
    concat_ranges,
    find_run_starts,
    unpack_arrays,
)
from jobsieve.llm.frequency_filter import build_shard, split_keys
from jobsieve.llm.tables import store_with_metrics, texts
from jobsieve.llm.tasks import (
    Batches,
    limit_batch_bytes,
    iter_groups,
    map_batches,
    map_groups,
)
from jobsieve.llm.text import split_words
from jobsieve.session import configured, shuffle_partitions
from jobsieve.workspace import BucketSpec

BYTES_AT_ONCE = 4 << 20
TEXT_BYTES_PER_SHARD = 4 << 20
# Limits on the number of key ranges per batch, and on the tasks a wide range is salted across.
MAX_RANGES = 1 << 13
TASKS_PER_RANGE = 16
# Partial counts are shuffled as 32-bit integers.
MAX_PARTIAL_COUNT = (1 << 32) - 1
# End-of-text sentinel. All other tokens are word hashes.
END_TOKEN = np.uint64(0x5851F42D4C957F2D)

_COUNTS_SCHEMA = (
    "shard bigint, tokens binary, token_counts binary, grams binary, gram_counts binary"
)
_SHARDS_SCHEMA = "shard bigint, words binary, tokens array<bigint>, counts array<bigint>, total bigint"


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts. Each ``table`` row has a shard's filter ``words``, ``tokens`` and ``counts``."""

    table: DataFrame
    buckets: BucketSpec
    order: int
    shards: int
    filter_bytes: int
    total_tokens: int
    distinct_tokens: int

    def vocabulary(self) -> DataFrame:
        """Return every ``token`` with its exact ``count``."""
        return self.table.select(inline(arrays_zip("tokens", "counts"))).toDF(
            "token", "count"
        )


def tokenize(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct tokens, each token's index into them, and the per-text offsets."""
    words = split_words(batch)
    encoded = packed(words.data, words.bounds).dictionary_encode()
    unique_words = get_byte_buffers(encoded.dictionary)[0].tobytes().split()
    vocab = np.append(
        np.fromiter(map(xxh64_intdigest, unique_words), np.uint64), END_TOKEN
    )
    indices = np.insert(encoded.indices.to_numpy(), words.offsets[1:], len(vocab) - 1)
    return vocab, indices, words.offsets + np.arange(len(words.offsets))


def iter_higher_order_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield the keys of the n-grams ending at each token and a validity mask, for n = 2..``order``.

    The `END_TOKEN` of one text is also the start marker of the next; valid n-grams never cross it.
    """
    keys = tokens
    positions = concat_ranges(0, np.diff(offsets))
    for size in range(2, order + 1):
        keys = mix_hashes(mix_hashes(np.roll(keys, 1) * GOLDEN_RATIO_64 + tokens))
        yield keys, positions >= size - 2


def count_ngrams(docs: DataFrame, order: int = 3) -> NgramCounts:
    """Count the tokens and n-grams up to ``order`` across all documents.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended.
    Vocabulary counts are exact. The filter stores the full quantised count of every token and
    higher-order n-gram, including singletons.
    """
    docs = texts(docs).select("text")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = 8 + total_bytes // TEXT_BYTES_PER_SHARD
    buckets = BucketSpec(shuffle_partitions(docs.sparkSession), "shard")
    # The shuffle partitioning already matches these buckets, so the writer can skip its own sort.
    with configured(docs.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
        table, metrics = store_with_metrics(
            map_groups(
                _count_by_shard(docs, order, shards),
                "shard",
                _build_shards,
                _SHARDS_SCHEMA,
            ),
            buckets,
            filter_bytes=F.sum(length("words")),
            total_tokens=F.sum("total"),
            distinct_tokens=F.sum(F.size("tokens")),
        )
    return NgramCounts(table, buckets, order, shards, **metrics)


def _count_by_shard(docs: DataFrame, order: int, shards: int) -> DataFrame:
    """Return partial counts, one shard per row, with higher-order n-grams keyed by their tags."""
    to_shards = partial(_pack_ranges, count=shards, gram_type=np.uint32)
    if shards <= MAX_RANGES:
        return map_batches(
            docs, partial(_count_batches, order=order, pack=to_shards), _COUNTS_SCHEMA
        )
    to_ranges = partial(_pack_ranges, count=MAX_RANGES, gram_type=np.uint64)
    range_counts = map_batches(
        docs, partial(_count_batches, order=order, pack=to_ranges), _COUNTS_SCHEMA
    )
    # Salt by partition ID so a retried task gets the same salt regardless of batch boundaries.
    range_counts = range_counts.withColumn(
        "salt", spark_partition_id() % TASKS_PER_RANGE
    )
    range_counts = range_counts.repartition("shard", "salt").sortWithinPartitions(
        "shard"
    )
    return map_batches(
        range_counts, partial(_merge_range_counts, pack=to_shards), _COUNTS_SCHEMA
    )


def _count_batches(batches: Batches, order: int, pack: Callable) -> Iterator[tuple]:
    for batch in limit_batch_bytes(batches, BYTES_AT_ONCE):
        vocab, indices, offsets = tokenize(batch["text"])
        sort_idx = np.argsort(vocab)
        tokens = vocab[sort_idx]
        token_counts = np.bincount(indices)[sort_idx]
        grams = [
            keys[is_valid]
            for keys, is_valid in iter_higher_order_ngrams(
                vocab[indices], offsets, order
            )
        ]
        yield pack(
            tokens, token_counts, *count_values(np.concatenate([tokens[:0], *grams]))
        )


def _merge_range_counts(batches: Batches, pack: Callable) -> Iterator[tuple]:
    for batch in batches:
        for rows in iter_groups(batch, "shard"):
            tokens = _sum_by_key(
                unpack_arrays(rows["tokens"], np.uint64), rows["token_counts"]
            )
            grams = _sum_by_key(
                unpack_arrays(rows["grams"], np.uint64), rows["gram_counts"]
            )
            yield pack(*_split_large_counts(*tokens), *_split_large_counts(*grams))


def _split_large_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each count above `MAX_PARTIAL_COUNT` into several entries with the same key and total."""
    repeats = -(-counts // MAX_PARTIAL_COUNT)
    remaining = (
        np.repeat(counts, repeats) - concat_ranges(0, repeats) * MAX_PARTIAL_COUNT
    )
    return np.repeat(keys, repeats), np.minimum(remaining, MAX_PARTIAL_COUNT)


def _pack_ranges(
    tokens, token_counts, grams, gram_counts, count: int, gram_type: type
) -> tuple:
    """Partition sorted keys and their counts into ``count`` ranges, one row per non-empty range."""
    token_ranges, gram_ranges = (split_keys(keys, count)[0] for keys in (tokens, grams))
    non_empty_ranges = np.union1d(
        *(ids[find_run_starts(ids)] for ids in (token_ranges, gram_ranges))
    )
    token_offsets, gram_offsets = (
        np.searchsorted(ids, np.append(non_empty_ranges, count))
        for ids in (token_ranges, gram_ranges)
    )
    return (
        non_empty_ranges,
        packed(tokens, token_offsets),
        packed(token_counts.astype(np.uint32), token_offsets),
        packed(grams.astype(gram_type), gram_offsets),
        packed(gram_counts.astype(np.uint32), gram_offsets),
    )


def _sum_by_key(keys: np.ndarray, counts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sort_idx = np.argsort(keys)
    starts = find_run_starts(keys[sort_idx])
    totals = np.add.reduceat(
        unpack_arrays(counts, np.uint32)[sort_idx], starts, dtype=np.int64
    )
    return keys[sort_idx[starts]], totals


def _build_shards(batch: pa.RecordBatch) -> Iterator[tuple]:
    for shard in iter_groups(batch, "shard"):
        tokens, token_counts = _sum_by_key(
            unpack_arrays(shard["tokens"], np.uint64), shard["token_counts"]
        )
        tags, tag_counts = _sum_by_key(
            unpack_arrays(shard["grams"], np.uint32), shard["gram_counts"]
        )
        filter_words = build_shard(
            np.concatenate([split_keys(tokens, 1)[1], tags]),
            np.concatenate([token_counts, tag_counts]),
        )
        list_offsets = np.array([0, len(tokens)])
        yield (
            shard["shard"][:1],
            [filter_words.tobytes()],
            listed(tokens.view(np.int64), list_offsets),
            listed(token_counts, list_offsets),
            [token_counts.sum()],
        )
