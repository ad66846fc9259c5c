"""Predict which search keywords return a given job title.

The model is a lookup table. Each title term (unigram or bigram) votes for the keywords it
co-occurs with, in proportion to their share of its occurrences. Terms concentrated on fewer
keywords get more weight, so 'senior' is a weak signal and 'site reliability' a strong one.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    desc,
    explode,
    when,
)

from jobsieve.functions.times import timestamp_literal
from jobsieve.functions.words import extract_terms
from jobsieve.operators.groups import first_per_group, top_per_group
from jobsieve.operators.joins import lookup_join
from jobsieve.plans.cards import SEEN_ORDER, get_identified_cards, with_fields
from jobsieve.reporting import report
from jobsieve.settings import TRAINING_CUTOFF
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize, observe_metrics, output_folder

MAX_SUGGESTIONS = 3

# A term with this many occurrences gets a confidence of 0.5.
SMOOTHING_SIGHTINGS = 3

# Appended to every title as a prior over the most frequent keywords. Its votes only break ties and
# provide fallback suggestions for titles with little training data.
FALLBACK_TERM = ""

# Use exact decimals so vote totals don't depend on summation order.
VOTE_TYPE = "decimal(20,18)"


def _with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "term", explode(array_append(extract_terms("title"), FALLBACK_TERM))
    )


def train(examples: DataFrame) -> DataFrame:
    """Build the ``(term, keyword, vote)`` model table from ``(title, keyword)`` examples."""
    titles = examples.groupBy("title", "keyword").agg(count("*").alias("seen"))
    counts = (
        _with_terms(titles).groupBy("term", "keyword").agg(F.sum("seen").alias("seen"))
    )
    counts = materialize(counts)
    sum_of_squares = F.sum(
        col("seen").cast("decimal(18,0)") * col("seen").cast("decimal(18,0)")
    )
    totals = counts.groupBy("term").agg(
        F.sum("seen").alias("total"), sum_of_squares.alias("squares")
    )
    shares = lookup_join(counts, totals, ["term"]).withColumn(
        "share", col("seen") / col("total")
    )

    concentration = col("squares").cast("double") / F.pow("total", 2)
    confidence = col("total") / (col("total") + SMOOTHING_SIGHTINGS)
    term_shares = shares.filter(col("term") != FALLBACK_TERM)
    priors = top_per_group(
        shares.filter(col("term") == FALLBACK_TERM),
        ["term"],
        [desc("seen"), "keyword"],
        MAX_SUGGESTIONS,
    )

    def compute_votes(df: DataFrame, weight: Column | float) -> DataFrame:
        vote = (col("share") * weight).cast(VOTE_TYPE)
        return df.select("term", "keyword", vote.alias("vote"))

    return compute_votes(term_shares, concentration * confidence).union(
        compute_votes(priors, 1)
    )


def suggest_keywords(model: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the top-ranked keywords for each distinct ``title``."""
    votes = lookup_join(
        _with_terms(titles.select("title").distinct()), model, ["term"], "inner"
    )
    is_fallback = col("term") == FALLBACK_TERM
    scores = votes.groupBy("title", "keyword").agg(
        F.sum(when(~is_fallback, col("vote"))).alias("votes"),
        F.sum(when(is_fallback, col("vote"))).alias("prior"),
    )
    order = [desc("votes"), desc("prior"), "keyword"]
    top_keywords = top_per_group(scores, ["title"], order, MAX_SUGGESTIONS)
    return top_keywords.select(
        "title", "rank", col("keyword").alias("suggested_keyword")
    )


def title_keyword_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on cards seen before ``cutoff``, and suggest keywords for jobs first seen since then.

    Reports the hit rate: how often a new job's actual search keyword is among its suggestions.
    """
    output_dir = output_folder(spark, out_dir)
    cards = get_identified_cards(read_table(spark, data_dir, "job_cards"))
    examples = with_fields(cards).select("job_id", "keyword", *SEEN_ORDER, "title")
    # Deduplicate repeat impressions so a job counts once per title and keyword.
    examples = materialize(
        first_per_group(examples, ["job_id", "title", "keyword"], SEEN_ORDER)
    )
    is_train = col("seen_at") < timestamp_literal(cutoff)
    model = SnapshotTable(output_dir / "title_keyword_model").write(
        train(examples.filter(is_train))
    )

    new_jobs = first_per_group(examples, ["job_id"], SEEN_ORDER).filter(~is_train)
    predictions, metrics = observe_metrics(
        lookup_join(
            new_jobs,
            suggest_keywords(model, examples.filter(~is_train)),
            ["title"],
            "inner",
        ),
        new_jobs=count_if(col("rank") == 1),
        hits=count_if(col("suggested_keyword") == col("keyword")),
    )
    suggestions = predictions.select("job_id", "rank", "title", "suggested_keyword")
    snapshot = SnapshotTable(output_dir / "keyword_suggestions").write(suggestions)
    hit_rate = (
        metrics.get["hits"] / metrics.get["new_jobs"]
        if metrics.get["new_jobs"]
        else None
    )
    report(output_dir, "title_keyword_model", **metrics.get, hit_rate=hit_rate)
    return snapshot
