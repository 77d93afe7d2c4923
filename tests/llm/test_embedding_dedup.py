import math

import numpy as np

from sluiceway.llm import queries
from sluiceway.llm.small_world import SmallWorld
from tests.support import assert_matches_sql, rows_of

COLUMNS = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_embeddings(seed):
    """Generate singletons, pairs on both sides of the threshold, a dense cluster and a long arc."""
    rng = np.random.default_rng(seed)
    base = l2_normalize(rng.normal(size=(500, 32)))
    pairs = base[:150] + rng.uniform(0.01, 0.05, (150, 1)) * rng.normal(size=(150, 32))
    cluster = base[200] + 0.01 * rng.normal(size=(300, 32))
    angles = np.linspace(0, 3, 80)[:, None]
    arc = np.cos(angles) * base[300] + np.sin(angles) * base[301]
    return rng.permutation(
        np.vstack([base, pairs, cluster, arc, base[:20], 3 * base[10:30]])
    )


def test_ann_search_finds_near_duplicates():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    graph = SmallWorld.build(vectors, 0.98, degree=16, beam=40)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    matches = graph.near_leaders(
        l2_normalize(vectors + 0.02 * rng.normal(size=vectors.shape))[-500:], 32
    )
    assert matches[:, -500:].diagonal().mean() >= 0.95


def test_embedding_components_match_sql(spark, small_data):
    result_df = queries.embedding_components(spark, small_data)
    assert_matches_sql(result_df, small_data, queries.EMBEDDING_COMPONENTS_SQL)
