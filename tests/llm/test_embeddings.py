"""Test the epsilon grid order join against a brute-force comparison of all pairs."""

import duckdb
import numpy as np
import pytest

from jobsieve.llm import embeddings
from jobsieve.llm.embeddings import (
    EMBEDDING_COMPONENTS_SQL,
    find_close_intervals,
    embedding_components,
    find_embedding_duplicates,
)
from jobsieve.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df, collect_records


def compute_reference_components(df) -> list[dict]:
    connection = duckdb.connect()
    connection.register("embeddings", df.toArrow())
    return connection.sql(EMBEDDING_COMPONENTS_SQL).to_arrow_table().to_pylist()


@pytest.mark.parametrize("block_size, leaf_size", [(2048, 16), (6, 256)])
def test_edges_and_components_match_brute_force(monkeypatch, block_size, leaf_size):
    monkeypatch.setattr(embeddings, "LEAF_SIZE", leaf_size)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(25, 12)) * np.geomspace(1, 0.1, 12)
    vectors = centroids[rng.zipf(1.4, 500) % 25] + rng.normal(
        scale=0.09, size=(500, 12)
    )
    vectors = (vectors * rng.uniform(0.1, 9, (500, 1))).tolist()
    edge_cases = [
        None,
        [],
        [1e30, 1e30],
        [2.0, 2.1],
        *([x] * 12 for x in (0.0, None, np.nan, np.inf)),
    ]
    rows = [(vector, [0, 0, 0, 1, None][n % 5]) for n, vector in enumerate(vectors)]
    rows += [(vector, 0) for vector in edge_cases * 2 + vectors[:1] * 40]
    df = create_df(
        [(300 - n, *row) for n, row in enumerate(rows)], SCHEMAS["embeddings"]
    )
    expected = compute_reference_components(df)
    assert 150 < sum(row["kept"] for row in expected) < 450
    result_df = find_embedding_duplicates(
        with_conflicting_columns(df), block_size=block_size
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_prunes_distant_intervals():
    points = np.linspace(0, 100, 8192)[:, None]
    assert (
        len(list(find_close_intervals(points, points, epsilon=0.2, same=True)))
        == 32 + 31
    )


def test_handles_duplicate_rows_null_ids_and_empty_input():
    df = create_df(
        [(5, [1.0], 0), (5, [1.0], 0), (None, [1.0], 0)], SCHEMAS["embeddings"]
    )
    assert to_multiset(find_embedding_duplicates(df), "vec_id", "n_links", "kept") == {
        (5, 1, True): 2
    }
    assert not collect_records(
        find_embedding_duplicates(create_df([], SCHEMAS["embeddings"]))
    )


def test_sample_embedding_components_match_reference(spark, samples):
    df = spark.read.parquet(str(samples / "sf0.001" / "embeddings.parquet"))
    assert to_multiset(embedding_components(spark, samples / "sf0.001")) == to_multiset(
        compute_reference_components(df)
    )
