"""SentencePiece document encoding and decoding, with token ids that match the reference library.

Both are map-only and need no shuffle. The model is broadcast; its size scales with the vocabulary.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from jobsieve.llm.arrays import (
    get_byte_buffers,
    listed,
    lengths_to_offsets,
    packed,
    slice_by_weight,
)
from jobsieve.llm.piece_model import PieceModel
from jobsieve.llm.tables import read_documents, texts
from jobsieve.llm.tasks import Batches, limit_batch_bytes, broadcast, map_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger batches contain more repeated words, but use more memory.
BYTES_AT_ONCE = 1 << 20
IDS_PER_BATCH = 1 << 18


@lru_cache(maxsize=4)
def _parse_model(model_file: bytes) -> PieceModel:
    return PieceModel.from_bytes(model_file)


def load_model(path: str | None = None) -> PieceModel:
    """Load a local model file, defaulting to `DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return _parse_model(file.read())


def encode_documents(
    docs: DataFrame, model: PieceModel, add_bos_eos: bool = True, as_bytes: bool = False
) -> DataFrame:
    """Tokenize each ``text`` and return ``doc_id``, ``n_tokens`` and ``ids``.

    ``add_bos_eos`` wraps each sequence in the BOS and EOS ids. ``ids`` is an array or, with
    ``as_bytes``, packed little-endian uint32 values, the format used by training shards.

    Null text is treated as empty and produces no content tokens. Long texts are not truncated, and
    ties between merges go to the leftmost. Duplicate rows are preserved, rows with a null
    ``doc_id`` are dropped, extra columns are ignored, and empty input returns an empty result.
    """
    model_broadcast = broadcast(docs.sparkSession, model)
    to_arrow, ids_type = (packed, "binary") if as_bytes else (listed, "array<int>")

    def encode(batches: Batches) -> Iterator[tuple]:
        for batch in limit_batch_bytes(batches, BYTES_AT_ONCE):
            ids, offsets = model_broadcast.value.encode(batch["text"], add_bos_eos)
            yield batch["doc_id"], np.diff(offsets), to_arrow(ids, offsets)

    return map_batches(
        texts(docs), encode, f"doc_id bigint, n_tokens bigint, ids {ids_type}"
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode either output format of `encode_documents`, returning ``doc_id``, ``ids``, ``text``.

    Null ids and control ids produce no text, and byte pieces that are invalid UTF-8 become U+FFFD.
    Returns one row per input row; extra columns are ignored.
    """
    model_broadcast = broadcast(encoded.sparkSession, model)
    ids_df = encoded.select(col("doc_id").cast("bigint"), "ids")

    def decode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            ids, offsets = _flatten_ids(
                batch["ids"], silent_id=model_broadcast.value.end_id
            )
            for chunk in slice_by_weight(np.diff(offsets), IDS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                text = model_broadcast.value.decode(
                    ids[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield batch["doc_id"][chunk], batch["ids"][chunk], text

    return map_batches(
        ids_df, decode, f"doc_id bigint, ids {ids_df.dtypes[1][1]}, text string"
    )


def _flatten_ids(column: pa.Array, silent_id: int) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return column.flatten().fill_null(silent_id).to_numpy(), lengths_to_offsets(
            lengths
        )
    data, offsets = get_byte_buffers(column.fill_null(b""))
    return data.view("<u4"), offsets // 4


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Round-trip every document and return checksums for comparison with another tokenizer."""
    model = load_model(model_path)
    encoded = encode_documents(read_documents(spark, data_dir), model, as_bytes=True)
    return decode_documents(encoded, model).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
