import math
from collections import Counter

import numpy as np

from tests.llm.corpus import write_data_folder, find_connected_components, count_rows
from wardlight.llm import queries
from wardlight.llm.embedding_dedup import EmbeddingDedup
from wardlight.llm.multi_index import MultiIndex, normalize_rows
from wardlight.session import records_to_df


def make_embeddings(spark, rows):
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    schema = "vec_id long, embedding array<float>, label int"
    return records_to_df(spark, records, schema).repartition(3)


def make_clustered_embeddings(spark):
    """Build one large cluster and many small ones, with cosine similarities near the threshold.

    Return the embeddings DataFrame and the ground-truth adjacency matrix.
    """
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 32))[
        np.append(np.zeros(300, int), np.arange(600) // 4)
    ]
    vectors = (centroids + 0.27 * rng.normal(size=centroids.shape)).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return (
        make_embeddings(spark, zip(range(900), vectors.tolist(), labels.tolist())),
        adjacency,
    )


def test_nearest_cells_are_ordered_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 7)))
    index = MultiIndex.fit(unit_vectors, 5)
    centroids = np.array([np.append(a, b) for a in index.first for b in index.second])
    cells_by_distance = np.linalg.norm(
        unit_vectors[:, None] - centroids, axis=2
    ).argsort(axis=1)

    for n_probes in (1, 3, 25):
        assert np.array_equal(
            index.nearest_cells(unit_vectors, n_probes), cells_by_distance[:, :n_probes]
        )


def test_probing_all_cells_matches_brute_force(strained, monkeypatch):
    monkeypatch.setattr(MultiIndex, "visits_for", lambda index, *_: index.cells)
    embeddings_df, adjacency = make_clustered_embeddings(strained)
    components = find_connected_components(range(900), np.argwhere(adjacency).tolist())

    result = EmbeddingDedup(tile_rows=150).groups(embeddings_df)

    assert count_rows(result, "*") == Counter(
        (i, adjacency[i].sum(), min(components[i]), i == min(components[i]), 1.0)
        for i in range(900)
    )


def test_recall_against_brute_force_with_small_cells(spark):
    embeddings_df, adjacency = make_clustered_embeddings(spark)

    result = (
        EmbeddingDedup(cell_rows=4).groups(embeddings_df).orderBy("vec_id").toArrow()
    )

    degrees = result["n_links"].to_numpy()
    true_degrees = adjacency.sum(axis=1)
    assert (degrees <= true_degrees).all()
    assert (
        degrees.sum() >= 0.95 * true_degrees.sum()
        and degrees[300:].sum() >= 0.9 * true_degrees[300:].sum()
    )
    assert 0.95 <= result["recall"][0].as_py() <= degrees.sum() / true_degrees.sum()


def test_embedding_groups_handles_edge_cases(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [9.0, 1.0], 1),
        (4, [4.0, 1.9], 1),
    ]
    rows += [(6, [1.0, 0.0], 2), (7, [1.0, 0.0], None), (8, [1.0, 0.0], None)]
    rows += [(9, [1.0, 0.0, 0.0], 1)]

    data_dir = write_data_folder(tmp_path, embeddings=make_embeddings(spark, rows))

    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [6, 7, 8, 9, *range(100, 112)]
    ]
    assert count_rows(
        queries.embedding_groups(spark, data_dir).drop("recall"), "*"
    ) == Counter(
        [
            *singletons,
            (5, 2, 4, False),
            (5, 2, 4, False),
            (None, 3, 4, False),
            (4, 1, 4, True),
        ]
    )
