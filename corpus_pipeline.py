"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage is a function ``(spark, docs, sf_dir)`` that takes the previous stage's output. Results
are materialized as Parquet and read back, so losing an executor never recomputes an earlier stage.
All stages except the last preserve the input schema.

Every stage drops rows without a ``doc_id``, treats null text as empty, processes long texts without
truncation, handles duplicate rows consistently, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.llm.decontamination import find_passages
from jobsieve.llm.language import identify_languages
from jobsieve.llm.lines import find_duplicate_lines, remove_lines
from jobsieve.llm.pieces import encode_documents, load_model
from jobsieve.llm.screened_joins import exclude_documents
from jobsieve.llm.simhash import find_simhash_duplicates
from jobsieve.llm.tables import read_corpus_table, read_documents, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    rejected_df = identify_languages(docs).filter("rejected")
    return exclude_documents(docs, store(rejected_df.select("doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty."""
    return remove_lines(docs, find_duplicate_lines(docs), drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the lowest id in each cluster."""
    clusters_df = find_simhash_duplicates(docs, shingle_words=4, radius=4)
    return exclude_documents(
        docs, store(clusters_df.filter(~col("kept")).select("doc_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited passage from the benchmark in ``sf_dir``."""
    contaminated_df = find_passages(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, store(contaminated_df.select("doc_id").distinct()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the SentencePiece ``ids``, including BOS and EOS."""
    return encode_documents(docs, load_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
