"""Test nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from solvara.functions import distances
from solvara.operators import cell_index, neighbours
from solvara.plans import features
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe
from tests import plain


def search(spark, points, **options):
    df = materialize(
        create_small_dataframe(
            spark, enumerate(points), "id BIGINT, features ARRAY<DOUBLE>"
        ).repartition(4)
    )
    return sorted(
        neighbours.nearest_neighbours(df, ["id"], len(points), **options).collect()
    )


def brute_force_neighbours(points):
    dist_matrix = plain.distances(points)
    nearest = np.argsort(dist_matrix, axis=1, kind="stable")[
        :, : min(5, len(points) - 1)
    ]
    return [
        (
            query_id,
            rank,
            neighbour_id,
            pytest.approx(dist_matrix[query_id, neighbour_id]),
        )
        for query_id, neighbour_ids in enumerate(nearest)
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    ]


def make_edge_case_points():
    """Generate clusters, a grid with tied distances, extreme outliers, and one point repeated in a third of rows."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(500, 6)) + 8 * rng.integers(3, size=(500, 1))
    points = [
        clusters,
        rng.integers(2, size=(90, 6)),
        1e6 * rng.normal(size=(4, 6)),
        np.tile(clusters[0], (300, 1)),
    ]
    return rng.permutation(np.concatenate(points))


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower thresholds so small inputs use the large-scale code path: stored blocks in a two-level cell index."""
    monkeypatch.setattr(neighbours, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(cell_index, "CELL_ROWS", 40)
    monkeypatch.setattr(cell_index, "BLOCK_ROWS", 60)
    monkeypatch.setattr(cell_index, "MIN_CELLS_PER_REGION", 2)


def test_broadcast_search_is_exact(spark):
    assert search(spark, make_edge_case_points()) == brute_force_neighbours(
        make_edge_case_points()
    )


def test_cell_index_search_is_exact(spark, small_blocks):
    assert search(spark, make_edge_case_points()) == brute_force_neighbours(
        make_edge_case_points()
    )


def test_index_levels_scale_with_sqrt_of_cell_count_and_rows_are_stored_once(
    spark, small_blocks
):
    points = np.random.default_rng(0).normal(size=(4000, 5))
    df = create_small_dataframe(
        spark, enumerate(points), "id BIGINT, features ARRAY<DOUBLE>"
    )
    cells = cell_index.CellIndex(
        df, ["id"], len(points), lambda assigned_df: assigned_df
    ).cells
    assert (
        len(cells.region_centres) == 10
        and 90 < sum(len(cells.cell_centres(n)) for n in range(10)) < 120
    )
    blocks_df = spark.read.parquet(f"{cells.folder}/blocks")
    assert blocks_df.selectExpr("sum(length(features))").first()[0] == points.nbytes


def test_cell_index_search_handles_identical_points(spark, small_blocks):
    points = np.ones((200, 3))
    assert search(spark, points) == brute_force_neighbours(points)


@pytest.mark.parametrize("recall", [None, 1.0])
@pytest.mark.parametrize("count", [1, 3, 7])
def test_small_inputs_match_brute_force(spark, count, recall):
    points = np.random.default_rng(count).normal(size=(count, 4))
    assert search(spark, points, recall=recall) == brute_force_neighbours(points)


@pytest.mark.parametrize("levels", [1, 2])
def test_approximate_search_meets_target_recall_and_is_deterministic(
    spark, request, levels
):
    if levels == 2:
        request.getfixturevalue("small_blocks")
    points = np.random.default_rng(1).normal(size=(3000, 12))
    actual = search(spark, points, recall=0.9)
    kth_distances = np.sort(plain.distances(points), axis=1)[:, 4]
    assert len(actual) == 5 * len(points)
    assert (
        0.88
        < np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in actual])
        < 1
    )
    assert actual == search(spark, points, recall=0.9)


def test_approximate_minority_neighbours_have_exact_distances(spark, data_dir):
    statements = plain.statements(data_dir)
    is_bankrupt = statements["class"] == 1
    key_to_index = {
        key: i
        for i, key in enumerate(
            key for key, selected in zip(statements.keys, is_bankrupt) if selected
        )
    }
    dist_matrix = plain.distances(plain.scaled(statements.ratios)[is_bankrupt])
    actual = sorted(features.minority_neighbours_approx(spark, data_dir).collect())

    assert [row[:3] for row in actual] == [
        (*key, rank) for key in key_to_index for rank in range(1, 6)
    ]
    assert len({(*row[:2], *row[3:5]) for row in actual}) == len(actual)
    distances = np.array([row.distance for row in actual]).reshape(-1, 5)
    assert distances.ravel() == pytest.approx(
        [dist_matrix[key_to_index[row[:2]], key_to_index[row[3:5]]] for row in actual]
    )
    assert (np.diff(distances) >= 0).all()
    assert (distances <= np.sort(dist_matrix, axis=1)[:, [4]] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize("scale", [1e-25, 1e-9, 1.0, 1e25])
def test_float32_prefilter_keeps_candidates_on_radius_boundary(scale, monkeypatch):
    screen_results = []
    original_screen = distances._screen
    monkeypatch.setattr(
        distances,
        "_screen",
        lambda *args: screen_results.append(original_screen(*args))
        or screen_results[-1],
    )
    queries, candidates = np.split(
        scale * np.random.default_rng(0).standard_t(3, (1600, 64)), [100]
    )
    dist_matrix = np.array(
        [np.sqrt(np.square(query - candidates).sum(axis=1)) for query in queries]
    )
    _, actual, _ = distances.find_nearest_neighbours(
        queries, candidates, 6, np.sort(dist_matrix, axis=1)[:, 2]
    )
    assert actual.tolist() == dist_matrix.argsort(axis=1)[:, :3].ravel().tolist()
    assert [pairs is not None for pairs in screen_results] == [scale in (1e-9, 1.0)]
