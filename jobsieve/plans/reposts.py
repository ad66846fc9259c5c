"""Unwrap redirect URLs and cluster reposts of the same job opening under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    when,
)

from jobsieve.functions.text import normalise, strip
from jobsieve.functions.urls import unwrap_nested_redirects
from jobsieve.operators.components import connected_components
from jobsieve.operators.joins import lookup_join
from jobsieve.settings import BOARD_DOMAIN
from jobsieve.sources.landed import read_table
from jobsieve.workspace import materialize


def resolve_final_urls(jobs: DataFrame) -> DataFrame:
    """Return the ``final_url`` and ``hops`` of each history row that has an apply URL."""
    jobs_with_url = jobs.filter(col("apply_url") != "")
    return jobs_with_url.select(
        "id", inline(array(unwrap_nested_redirects("apply_url")))
    )


def redirect_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap nested redirect and tracking links in saved apply URLs, without network requests."""
    return resolve_final_urls(read_table(spark, data_dir, "extracted_jobs"))


def _build_signatures(jobs: DataFrame) -> DataFrame:
    """Build each job's match keys: (title, company, location) and its external apply URL."""
    fields = [normalise(name) for name in ("title", "company", "location")]
    has_all_fields = (fields[0] != "") & (fields[1] != "") & (fields[2] != "")
    url = strip("apply_url")
    is_external = (url != "") & ~url.contains(BOARD_DOMAIN.text())
    signatures = array(
        when(has_all_fields, array(*fields)), when(is_external, array(url))
    )
    return jobs.select("job_id", explode(signatures).alias("signature")).dropna()


def cluster_reposts(jobs: DataFrame) -> DataFrame:
    """Return each job id with its repost cluster's id (the smallest job id) and size.

    Jobs that share a signature are linked to the smallest id among them rather than pairwise,
    which gives the same connected components with a linear number of edges.
    """
    jobs = jobs.filter(col("job_id") != "")
    signatures = materialize(_build_signatures(jobs))
    representatives = signatures.groupBy("signature").agg(
        F.min("job_id").alias("b"), count("*").alias("sharing")
    )
    edges = lookup_join(
        signatures, representatives.filter("sharing > 1"), ["signature"], "inner"
    )
    components = connected_components(edges.select(col("job_id").alias("a"), "b"))

    job_ids = jobs.select("job_id").distinct()
    labelled = job_ids.join(
        components.withColumnRenamed("node", "job_id"), "job_id", "left"
    ).select("job_id", coalesce("component", "job_id").alias("cluster_id"))
    repost_counts = components.groupBy(col("component").alias("cluster_id")).count()
    size = (coalesce("count", lit(0)) + 1).alias("cluster_size")
    return lookup_join(labelled, repost_counts, ["cluster_id"]).select(
        "job_id", "cluster_id", size
    )


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job ids that are reposts of the same opening, which deduplication by id misses."""
    return cluster_reposts(read_table(spark, data_dir, "extracted_jobs"))
