"""Tests for union-find, bitmap-prefiltered joins and grouped map tasks."""

from random import Random

import numpy as np

from jobsieve.llm import screened_joins
from jobsieve.llm.tasks import iter_groups, map_groups
from jobsieve.llm.union_find import POINTERS_SCHEMA, find_roots, union_edges
from jobsieve.session import configured
from tests.llm.corpus import collect_by_id, documents, find_connected_components
from tests.support import to_multiset, create_df


def test_union_edges_uses_smallest_id_as_root():
    edges = np.random.default_rng(1).integers(-300, 300, (2, 350))
    expected = find_connected_components(edges.ravel(), edges.T)
    assert dict(zip(*union_edges(*edges))) == {
        n: root for n, root in expected.items() if n != root
    }


def test_find_roots_handles_long_chain_star_and_random_edges():
    rng = Random(2)
    edges = [(n + 1, n) for n in range(200)] + [(999, n) for n in range(300, 500)]
    edges += [
        sorted(rng.sample(range(1000, 1400), 2), reverse=True) for _ in range(220)
    ]
    expected = find_connected_components(range(1400), edges)
    actual = dict(find_roots(create_df(edges, POINTERS_SCHEMA)).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_group_rows(batch):
        for group in iter_groups(batch, "key"):
            yield group["key"][:1], [group.num_rows]

    df = create_df([(key,) for key in range(12) for _ in range(key)], "key bigint")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = to_multiset(
            map_groups(df, "key", count_group_rows, "key bigint, size bigint")
        )
    assert actual == {(key, key): 1 for key in range(1, 12)}


def test_bitmap_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(screened_joins, "BITMAP_WORDS", 1)
    docs_df = documents(map(str, range(200)))
    filtered_df = screened_joins.exclude_documents(
        docs_df, create_df([(3,), (70,), (-5,)], "doc_id bigint")
    )
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_id(filtered_df)) == set(range(200)) - {3, 70}
