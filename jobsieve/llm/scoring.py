"""Document scoring with an n-gram language model backed by a log-frequency Bloom filter.

The filter grows with the corpus, so it stays sharded. Documents are batched within their input
partitions. Both are stored as bucketed tables, so only lookup queries and responses are shuffled.
Each batch sends its distinct keys to the matching shards and receives one byte per key. Key
positions are recomputed when the responses arrive, which is cheaper than storing them.
An exact unigram score is also returned, as a baseline unaffected by quantisation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    size,
    spark_partition_id,
)

from jobsieve.llm.arrays import (
    get_byte_buffers,
    listed,
    lookup_sorted,
    packed,
    concat_ranges,
    find_run_starts,
    unpack_arrays,
)
from jobsieve.llm.frequency_filter import COUNT_BY_LEVEL, FrequencyFilter, split_keys
from jobsieve.llm.ngrams import (
    NgramCounts,
    count_ngrams,
    iter_higher_order_ngrams,
    tokenize,
)
from jobsieve.llm.tables import assign_fold, read_documents, store, texts
from jobsieve.llm.tasks import (
    MAX_TASKS_PER_PARTITION,
    Batches,
    broadcast,
    iter_groups,
    map_batches,
    map_groups,
    numbers,
)
from jobsieve.operators.groups import last_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.session import shuffle_partitions
from jobsieve.workspace import BucketSpec

BYTES_AT_ONCE = 2 << 20
# Lookups run in passes, and each pass's queries are freed before the next pass writes its own.
# Every pass rescans the filter, so the pass count is capped, and reduced further for small inputs.
MAX_PASSES = 4
MIN_BATCHES_PER_PASS = 16
_BATCHES_SCHEMA = "doc_id bigint, text string, batch bigint, turn bigint"
_MESSAGES_SCHEMA = "batch bigint, shard bigint, data binary"
# ``gain`` is what common tokens add to the score of a fully out-of-vocabulary text.
# ``rare`` lists the remaining tokens.
_GAINS_SCHEMA = "doc_id bigint, n_tokens bigint, gain double, rare array<bigint>"

# Maps the output of `tokenize` to columns with one value per text.
UnigramScorer = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing for unigrams and Jelinek-Mercer interpolation for higher-order n-grams.

    If an n-gram's context is in the filter, its relative frequency is weighted by ``weight`` and
    the next lower-order estimate by ``1 - weight``.
    """

    pseudo_count: float = 0.1
    weight: float = 0.25

    def unigram_total(self, counts: NgramCounts) -> float:
        return counts.total_tokens + self.pseudo_count * (counts.distinct_tokens + 1)

    def log_chances(
        self,
        levels: np.ndarray,
        ngram_probes: list[Callable],
        offsets: np.ndarray,
        total: float,
    ) -> np.ndarray:
        """Return each text's log10 probability, given its tokens' quantised counts (``levels``).

        ``ngram_probes`` has one function per higher order, which returns n-gram levels capped at
        the given upper bounds. An n-gram cannot be more frequent than either of its (n-1)-grams,
        which avoids most probes and eliminates most false positives.
        """
        probs = (COUNT_BY_LEVEL[levels] + self.pseudo_count) / total
        positions = concat_ranges(0, np.diff(offsets))
        for min_position, probe in enumerate(ngram_probes):
            context_levels = np.roll(levels, 1) * (positions >= min_position)
            levels = probe(np.minimum(context_levels, levels))
            frequencies = COUNT_BY_LEVEL[levels] / np.maximum(
                COUNT_BY_LEVEL[context_levels], 1
            )
            probs += (context_levels > 0) * self.weight * (frequencies - probs)
        return np.add.reduceat(np.log10(np.minimum(probs, 1)), offsets[:-1])


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Score each ``text`` using the training corpus counts from `count_ngrams`.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the exact unigram
    ``base_score`` and the model's ``score``. Both scores are log10 probabilities.
    ``max_broadcast_bytes`` limits the broadcast size and does not affect the result.

    Null or empty text has only an end token, and long texts are not truncated. Duplicate rows all
    count in training but produce one row here. Rows with a null ``doc_id`` are dropped, extra
    columns are ignored, and empty input returns an empty result. If the training corpus is empty,
    every score is 0.
    """
    docs = texts(docs)
    vocabulary = counts.vocabulary()
    # Limit the common-token table (16 bytes per token) to one eighth of the broadcast budget.
    is_common = col("count") > _find_rare_count_threshold(
        counts, max_broadcast_bytes // (8 * 16)
    )
    unigram_scorer = _build_common_token_scorer(
        vocabulary.filter(is_common), smoothing.pseudo_count
    )
    partial_scores = _score_batches(docs, counts, smoothing, unigram_scorer)
    return _with_base_score(
        partial_scores, vocabulary.filter(~is_common), counts, smoothing
    )


def _score_batches(
    docs: DataFrame,
    counts: NgramCounts,
    smoothing: Smoothing,
    unigram_scorer: UnigramScorer,
) -> DataFrame:
    """Materialize one row per document with unigram gains (`_GAINS_SCHEMA`) and model ``score``."""
    total_bytes = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_batches = total_bytes // BYTES_AT_ONCE
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_tasks = max(n_partitions, min(MAX_TASKS_PER_PARTITION * n_partitions, n_batches))
    n_passes = max(1, min(MAX_PASSES, n_batches // MIN_BATCHES_PER_PASS))
    docs = store(
        _assign_batches(docs, BYTES_AT_ONCE, n_passes), BucketSpec(n_tasks, "batch")
    )
    order = counts.order
    total = smoothing.unigram_total(counts)

    def score(rows: pa.RecordBatch) -> Iterator[tuple]:
        for batch in iter_groups(rows, "batch"):
            doc_rows = batch.filter(batch["shard"].is_null())
            response_rows = batch.filter(batch["shard"].is_valid()).sort_by("shard")
            distinct_tokens, token_idx, offsets = tokenized = tokenize(doc_rows["text"])
            _, inverse_idx = np.unique(
                _build_lookup_keys(*tokenized, order), return_inverse=True
            )
            levels = unpack_arrays(response_rows["data"], np.uint8)[inverse_idx]
            levels_by_order = levels[len(distinct_tokens) :].reshape(
                order - 1, len(token_idx)
            )
            ngram_probes = [
                partial(np.minimum, order_levels) for order_levels in levels_by_order
            ]
            scores = smoothing.log_chances(
                levels[token_idx], ngram_probes, offsets, total
            )
            yield doc_rows["doc_id"], *unigram_scorer(*tokenized), scores

    responses = _probe_shards(docs, counts, n_tasks, n_passes).repartition(
        n_tasks, "batch"
    )
    # Spark only detects that both sides are co-partitioned if the shuffled side comes first.
    combined = responses.unionByName(docs.drop("turn"), True)
    scored = map_groups(
        combined, "batch", score, f"{_GAINS_SCHEMA}, score double", n_tasks
    )
    return store(last_per_group(scored, ["doc_id"], scored.columns[1:]))


def _assign_batches(docs: DataFrame, batch_bytes: int, turns: int) -> DataFrame:
    """Assign consecutive texts in each partition to batches and passes (`_BATCHES_SCHEMA`).

    The assignment is non-deterministic and may change if the DataFrame is recomputed.
    """

    def assign_batch_ids(batches: Batches) -> Iterator[tuple]:
        bytes_seen = 0
        for rows in batches:
            partition_id, sizes = numbers(rows, "task", "size")
            end_offsets = bytes_seen + np.cumsum(sizes)
            batch_idx = (end_offsets - sizes) // batch_bytes
            bytes_seen = end_offsets[-1]
            yield rows["doc_id"], rows["text"], (partition_id << 32) + batch_idx, (
                partition_id + batch_idx
            ) % turns

    extra_columns = {
        "task": spark_partition_id().cast("bigint"),
        "size": octet_length("text") + 1,
    }
    return map_batches(
        docs.withColumns(extra_columns), assign_batch_ids, _BATCHES_SCHEMA
    )


def _build_lookup_keys(
    distinct_tokens: np.ndarray, places: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the distinct tokens, then for each order the n-gram ending at each token (0 if none).

    The set of keys is independent of row order, so it is the same on every read of a batch.
    """
    ngrams = iter_higher_order_ngrams(distinct_tokens[places], offsets, order)
    return np.concatenate(
        [distinct_tokens, *(keys * exists for keys, exists in ngrams)]
    )


def _probe_shards(
    docs: DataFrame, counts: NgramCounts, n_tasks: int, turns: int
) -> DataFrame:
    """Look up the levels of each batch's distinct keys and materialize them (`_MESSAGES_SCHEMA`).

    Sorting a batch's responses by shard puts the levels in ascending key order.
    """
    build_queries = partial(
        _build_shard_queries, order=counts.order, shards=counts.shards
    )
    responses = []
    for pass_idx in range(turns):
        pass_docs = docs.filter(col("turn") == pass_idx).select("batch", "text")
        queries = map_groups(
            pass_docs, "batch", build_queries, _MESSAGES_SCHEMA, n_tasks
        ).repartition(*counts.buckets)
        queries = queries.unionByName(counts.table.select("shard", "words"), True)
        # Both sides of the union already have this partitioning, so Spark adds no shuffle.
        queries = queries.repartition(*counts.buckets).sortWithinPartitions(
            "shard", "batch"
        )
        responses.append(
            store(map_batches(queries, _answer_shard_queries, _MESSAGES_SCHEMA))
        )
    return reduce(DataFrame.union, responses)


def _build_shard_queries(
    rows: pa.RecordBatch, order: int, shards: int
) -> Iterator[tuple]:
    """Build one query per batch and shard, containing the tags of the distinct keys."""
    for batch in iter_groups(rows, "batch"):
        keys = np.sort(_build_lookup_keys(*tokenize(batch["text"]), order))
        shard_ids, tags = split_keys(keys[find_run_starts(keys)], shards)
        starts = find_run_starts(shard_ids)
        batch_ids = np.full(len(starts), batch["batch"][0].as_py())
        yield batch_ids, shard_ids[starts], packed(tags, np.append(starts, len(tags)))


def _answer_shard_queries(batches: Batches) -> Iterator[tuple]:
    """Stream queries against each shard's filter. A shard's ``words`` must precede its queries."""
    filter_cache = {}
    for shard in (rows for batch in batches for rows in iter_groups(batch, "shard")):
        shard_id = shard["shard"][0].as_py()
        if shard_id not in filter_cache:
            filter_cache = {
                shard_id: FrequencyFilter.of(
                    [unpack_arrays(shard["words"].drop_null(), np.uint64)]
                )
            }
        queries = shard.filter(shard["words"].is_null())
        levels = filter_cache[shard_id].levels(
            unpack_arrays(queries["data"], np.uint32).astype(np.uint64)
        )
        yield queries["batch"], queries["shard"], packed(
            levels, get_byte_buffers(queries["data"])[1] // 4
        )


def _build_common_token_scorer(
    common_vocab: DataFrame, pseudo_count: float
) -> UnigramScorer:
    """Broadcast ``common_vocab`` and return a scorer for the unigram gains in `_GAINS_SCHEMA`."""
    columns = common_vocab.toArrow().sort_by("token").columns
    vocab_broadcast = broadcast(
        common_vocab.sparkSession, [column.to_numpy() for column in columns]
    )

    def compute_gains(
        distinct_tokens: np.ndarray, places: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        distinct_tokens = distinct_tokens.view(np.int64)
        # Look up tokens in sorted order for better CPU cache locality in the binary search.
        sort_idx = np.argsort(distinct_tokens)
        token_counts = np.empty(len(distinct_tokens), np.int64)
        token_counts[sort_idx] = lookup_sorted(
            *vocab_broadcast.value, distinct_tokens[sort_idx], 0
        )
        gain = np.add.reduceat(
            np.log10(1 + token_counts / pseudo_count)[places], offsets[:-1]
        )
        rare = np.flatnonzero((token_counts == 0)[places])
        rare = listed(distinct_tokens[places[rare]], np.searchsorted(rare, offsets))
        return np.diff(offsets), gain, rare

    return compute_gains


def _with_base_score(
    partial_scores: DataFrame,
    rare_counts: DataFrame,
    counts: NgramCounts,
    smoothing: Smoothing,
) -> DataFrame:
    """Complete the exact unigram scores by joining the ``rare`` tokens to their counts."""
    pseudo_count = smoothing.pseudo_count
    rare_df = partial_scores.select("doc_id", explode("rare").alias("token"))
    rare_df = lookup_join(rare_df, rare_counts, ["token"], "inner").groupBy("doc_id")
    gain = F.sum(F.log10(1 + col("count") / pseudo_count))
    rare_df = rare_df.agg(count("*").alias("rare_known"), gain.alias("rare_gain"))
    oov_score = col("n_tokens") * log10(pseudo_count / smoothing.unigram_total(counts))
    return (
        partial_scores.join(rare_df, "doc_id", "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - size("rare") + col("rare_known")).alias("n_known"),
            (oov_score + col("gain") + col("rare_gain")).alias("base_score"),
            "score",
        )
    )


def _find_rare_count_threshold(counts: NgramCounts, max_common: int) -> int:
    """Return a count that at most ``max_common`` tokens exceed, using a log2 histogram."""
    if counts.distinct_tokens > max_common:
        by_level = counts.vocabulary().groupBy(floor(log2("count")))
        histogram = by_level.agg(F.max("count"), count("*"))
        for _, max_count, n_tokens in sorted(histogram.collect(), reverse=True):
            max_common -= n_tokens
            if max_common < 0:
                return max_count
    return 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on nine of ten folds and score all documents, flagging the ``held_out`` fold."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(10) == 0
    counts = count_ngrams(docs.filter(~held_out))
    return score_documents(docs, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.total_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
