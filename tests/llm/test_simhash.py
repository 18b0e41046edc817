import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lodgemart.llm.popcount_grid import PopcountGrids, find_spanning_edges
from lodgemart.llm.queries import read_table, simhash_groups
from lodgemart.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df, values


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]


def find_pairs_within_distance(fingerprints, max_distance):
    bits = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def generate_fingerprint_chains(num_random_chains, chain_length, max_flips, bits=64):
    """Generate chains of distinct fingerprints, with neighbours both within and beyond the distance threshold."""
    rng, fingerprints = random.Random(0), set()
    for value in [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(num_random_chains)),
    ]:
        for _ in range(chain_length):
            fingerprints.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(bits), rng.randint(1, max_flips))
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_fingerprints_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b c d e",
        "x y z w " * 5,
        generate_text(1, 70_000),
    ]
    actual = collect_column_by_doc_id(
        with_fingerprint(make_documents_df(texts)), "fingerprint"
    )
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    "grids",
    [
        PopcountGrids(4),
        PopcountGrids(4, 2),
        PopcountGrids(4, 5, 4),
        PopcountGrids(3, 1, 16),
        PopcountGrids(1, 2, 8),
    ],
)
def test_close_pairs_share_a_cell_and_satisfy_lower_bound(grids):
    fingerprints = generate_fingerprint_chains(60, 8, 5)
    cells = {
        (value, is_probe): set() for value in fingerprints for is_probe in (False, True)
    }
    for columns in grids.placements(fingerprints):
        for value, cell, is_probe in zip(*columns):
            cells[value, is_probe].add(cell)
    points = grids.embed(fingerprints).T
    unary = grids.unary(fingerprints)
    for left, right in find_pairs_within_distance(fingerprints, grids.max_distance):
        a, b = fingerprints[[left, right]]
        assert cells[a, False] & cells[b, True] or cells[a, True] & cells[b, False]
        manhattan = abs(points[left] - points[right]).sum()
        assert (
            np.bitwise_count(unary[left] ^ unary[right])
            == manhattan
            <= grids.max_distance
        )


@pytest.mark.parametrize("distance", [0, 4])
def test_groups_match_all_pairs_comparison(as_if_huge, distance):
    fingerprints = np.random.default_rng(0).choice(
        generate_fingerprint_chains(40, 25, 5), 2000
    )
    grouped_df = group_fingerprints(
        make_df("doc_id long, fingerprint long", enumerate(fingerprints)),
        "doc_id",
        distance,
    )
    assert collect_column_by_doc_id(
        grouped_df, "component_id"
    ) == find_reference_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )


def test_tiling_dense_cells_preserves_connectivity_without_emitting_all_pairs(
    as_if_huge,
):
    fingerprints = np.union1d(
        generate_fingerprint_chains(0, 300, 2, bits=10),
        generate_fingerprint_chains(0, 300, 7, bits=34),
    )
    df = make_df("fingerprint long", [(value,) for value in fingerprints])
    edges = np.searchsorted(
        fingerprints, values(find_spanning_edges(df, PopcountGrids(4), tile_side=32))
    ).tolist()
    pairs = find_pairs_within_distance(fingerprints, 4)
    assert find_reference_components(
        len(fingerprints), edges
    ) == find_reference_components(len(fingerprints), pairs)
    assert len(edges) < 4 * len(fingerprints) < len(pairs)


def test_simhash_groups_query_matches_brute_force(spark, medium_folder):
    texts = collect_column_by_doc_id(
        read_table(spark, medium_folder, "documents"), "text"
    )
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    roots = find_reference_components(
        len(texts), find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", root)
        for doc_id, (value, root) in enumerate(zip(fingerprints, roots))
    ]
    assert_rows(
        simhash_groups(spark, medium_folder),
        "doc_id fingerprint component_id",
        expected,
    )


def test_grouping_handles_null_and_duplicate_keys():
    df = make_df(
        "id long, fingerprint long",
        [(7, 0), (None, 15), (3, 255), (3, -1), (None, 2**40 - 1), (7, 0)],
    )
    expected = [(7, 3), (None, 3), (3, 3), (3, 3), (None, None), (7, 3)]
    assert_rows(group_fingerprints(df, "id"), "id component_id", expected)


def test_deduplication_keeps_one_row_per_group_without_shuffling_text(
    as_if_huge, capsys
):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 100)
    third_text = generate_text(3, 100)
    rows = [
        (9, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (5, second_text),
        (5, second_text),
        (9, third_text),
        (6, None),
        (8, ""),
    ]
    docs_df = make_df(
        "doc_id long, text string, fingerprint int",
        [(*row, 1) for row in [*rows, (None, "alone")]],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    deduplicated_df.explain("formatted")
    assert "Exchange" not in capsys.readouterr().out
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        "doc_id text",
        [
            (4, f"{long_text} more"),
            (5, second_text),
            (9, third_text),
            (6, None),
            (None, "alone"),
        ],
    )
