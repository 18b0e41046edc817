from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgemart.llm import voronoi_join
from lodgemart.llm.voronoi_join import top_k_inner_products
from tests.support import assert_rows, make_df

COLUMNS = "query_id rank neighbour_id score"


def make_vectors_df(rows, element_type="long"):
    return make_df(f"vec_id long, embedding array<{element_type}>", rows)


def brute_force_knn(matrix, query_stride, k):
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix @ matrix[query_id]).tolist()
        top_k = sorted(
            (-score, neighbour_id)
            for neighbour_id, score in enumerate(scores)
            if neighbour_id != query_id
        )[:k]
        yield from (
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(top_k, 1)
        )


def assert_matches_brute_force(matrix, k=5, **options):
    vectors_df = make_vectors_df(enumerate(matrix.tolist())).repartition(3)
    actual_df = top_k_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, k, **options
    )
    assert_rows(actual_df, COLUMNS, brute_force_knn(matrix, 7, k))


def get_exact_search_tiles(matrix, **options):
    routed_dfs = []
    original_route = voronoi_join._route
    with patch.object(
        voronoi_join,
        "_route",
        lambda *args: routed_dfs.extend(original_route(*args)) or routed_dfs,
    ):
        assert_matches_brute_force(matrix, **options)
    return routed_dfs


def assert_single_tile_matches_brute_force(matrix, cell_ids, k=5, dtype=np.float64):
    table = pa.table(
        {"cell": cell_ids, "id": np.arange(len(matrix)), "vector": matrix.tolist()}
    )
    actual = voronoi_join._top_k_in_tile(
        table[::7], table, k, matrix.shape[1], True, dtype
    )
    assert list(zip(*actual)) == [
        (query_id, neighbour_id, score)
        for query_id, _, neighbour_id, score in brute_force_knn(matrix, 7, k)
    ]


def make_clustered_vectors():
    return np.repeat(1000 * np.eye(12, dtype=int), 140, axis=0) + np.random.default_rng(
        3
    ).integers(-4, 5, (1680, 12))


def test_handles_vectors_with_varying_norms_across_many_tiles():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-9, 10, (900, 6)) * rng.integers(0, 20, (900, 1))
    assert_matches_brute_force(matrix, queries_per_task=6, rows_per_task=200)


def test_handles_heavily_duplicated_vector_and_tied_scores():
    matrix = np.random.default_rng(1).integers(-1, 2, (900, 4))
    matrix[::3] = 1
    assert_matches_brute_force(matrix, queries_per_task=10, rows_per_task=100)


def test_scores_beyond_double_precision_are_exact():
    assert_matches_brute_force(2**29 + np.random.default_rng(2).integers(0, 3, (60, 4)))


def test_clustered_vectors_are_routed_only_to_relevant_tiles():
    queries_df, vectors_df = get_exact_search_tiles(
        make_clustered_vectors(), queries_per_task=20
    )
    assert queries_df.select("tile").distinct().count() >= 12
    assert vectors_df.count() <= 2 * len(make_clustered_vectors())


def test_tile_search_prunes_cells_of_other_clusters():
    comparison_counts = []
    original_compare = voronoi_join._TopKSearch.compare

    def compare_spy(search, query_mask, ids, block):
        comparison_counts.append(query_mask.sum() * len(block))
        original_compare(search, query_mask, ids, block)

    with patch.object(voronoi_join._TopKSearch, "compare", compare_spy):
        assert_single_tile_matches_brute_force(
            make_clustered_vectors(), np.repeat(np.arange(12), 140)
        )
    assert sum(comparison_counts) == 1680 // 7 * 140


@settings(max_examples=150, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    rows=st.integers(1, 600),
    largest=st.sampled_from([0, 1, 50]),
    cells=st.integers(1, 40),
    k=st.sampled_from([1, 5, 300]),
    arithmetic=st.sampled_from([np.float64, np.int64]),
)
def test_tile_search_is_exact_for_any_cell_assignment(
    seed, rows, largest, cells, k, arithmetic
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-largest, largest + 1, (rows, 3))
    assert_single_tile_matches_brute_force(
        matrix, rng.integers(0, cells, rows), k, arithmetic
    )


def test_high_dimensional_vectors_use_smaller_tiles():
    matrix = np.random.default_rng(4).integers(-9, 10, (700, 100))
    with patch.object(voronoi_join, "COMPONENTS_AT_ONCE", 50 * 100):
        routed_dfs = get_exact_search_tiles(matrix)
    assert all(
        df.groupBy("tile").count().filter("count > 100").isEmpty() for df in routed_dfs
    )


@pytest.mark.parametrize(
    ("largest", "moved_as"), [(127, "tinyint"), (128, "smallint"), (2**31, "bigint")]
)
def test_integer_vectors_are_downcast_to_narrowest_type_for_shuffle(largest, moved_as):
    _, vectors_df = get_exact_search_tiles(
        np.array([[largest, 0], [largest, 0], [0, -largest], [1, 1]])
    )
    assert dict(vectors_df.dtypes)["vector"] == f"array<{moved_as}>"


def test_invalid_vectors_are_excluded_and_short_vectors_are_zero_padded():
    invalid_rows = [
        (4, None),
        (5, [None, 9]),
        (6, [float("nan"), 9]),
        (7, [9, float("-inf")]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors_df(
        [
            (0, [1, 0.5]),
            (0, [1, 0.5]),
            (1, [2]),
            (1, [2]),
            (2, [0, -1]),
            (3, []),
            *invalid_rows,
        ],
        "float",
    )
    queries_df = vectors_df.filter("vec_id IN (0, 4, 5, 6)")
    expected = [(0, 1, 1, 2), (0, 2, 1, 2), (0, 3, 3, 0), (0, 4, 2, -0.5)]
    assert_rows(top_k_inner_products(queries_df, vectors_df, 9), COLUMNS, expected)
    assert_rows(
        top_k_inner_products(queries_df, vectors_df, 3, exclude_self=False),
        COLUMNS,
        [*expected[:2], (0, 3, 0, 1.25)],
    )


def test_returns_no_rows_without_queries_or_candidates():
    single_row_df = make_vectors_df([(0, [0, 0])])
    empty_df = make_vectors_df([])
    for queries_df, vectors_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_k_inner_products(queries_df, vectors_df, 5).collect() == []


def test_rejects_vectors_whose_scores_could_overflow():
    vectors_df = make_vectors_df([(0, [2**40]), (1, [2**40])])
    with pytest.raises(ValueError, match="overflow"):
        top_k_inner_products(vectors_df, vectors_df, 1)
