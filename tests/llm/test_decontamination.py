import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgemart.llm import ragged
from lodgemart.llm.decontamination import (
    ITEMS_PER_BATCH,
    find_contamination,
    remove_spans,
)
from lodgemart.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import collect_column_by_doc_id, make_documents_df, generate_text
from tests.support import assert_rows, make_df

token_sequence_strategy = st.lists(
    st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=150
)


def items(*rows):
    return make_df("item_id long, text string", rows)


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@given(token_sequence_strategy)
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=200)
@given(
    token_sequence_strategy,
    st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=5), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_matches_linear_scan(symbols, patterns, sample_interval):
    index = FmIndex(np.array(symbols), sample_interval)
    lengths = np.array(list(map(len, patterns)))
    range_starts, counts = index.search(
        np.concatenate(patterns), ragged.lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, range_start, count in zip(patterns, range_starts, counts):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(range_start + np.arange(count))) == expected


def test_match_requires_13_gram_unless_benchmark_item_is_shorter():
    texts = [
        f"x {make_numbered_words(0, 12)} y",
        f"x {make_numbered_words(3, 16).upper().replace(' ', ', ')} y",
        f"{make_numbered_words(0, 30)} short item",
        make_numbered_words(0, 6),
        make_numbered_words(6, 13),
        None,
        "?!",
    ]
    items_without_words = [(3, None), (4, "...")]
    benchmark_df = items(
        (9, make_numbered_words(0, 20)),
        (10, make_numbered_words(10, 30)),
        (2, "Short, item!"),
        *items_without_words,
    )
    result_df = find_contamination(make_documents_df(texts, partitions=1), benchmark_df)
    result_df = result_df.selectExpr("*", "array_join(item_ids, ',') AS ids")
    expected = [
        (0, 14, 0, ""),
        (1, 15, 13, "9"),
        (2, 32, 32, "10,2,9"),
        (3, 6, 0, ""),
        (4, 7, 0, ""),
        (5, 0, 0, ""),
    ]
    assert_rows(result_df, "doc_id n_words n_hit ids", [*expected, (6, 0, 0, "")])


def test_contamination_threshold_is_five_percent_of_words():
    texts = [
        f"leak {make_numbered_words(0, 19)}",
        f"leak {make_numbered_words(0, 20)}",
        "",
    ]
    assert collect_column_by_doc_id(
        find_contamination(make_documents_df(texts), items((None, "leak"))),
        "contaminated",
    ) == [True, False, False]
    assert (
        collect_column_by_doc_id(
            find_contamination(make_documents_df(texts), items()), "contaminated"
        )
        == [False] * 3
    )


def test_adjacent_matches_merge_into_one_removable_span():
    texts = ["Ünï \U0001f600 (a b c, d é) stays; A b.", "a b", "clean", None]
    result_df = find_contamination(
        make_documents_df(texts, partitions=1),
        items((1, "a b"), (2, "b c"), (3, "d é")),
    )
    assert [
        list(map(tuple, spans))
        for spans in collect_column_by_doc_id(result_df, "hit_spans")
    ] == [[(7, 17), (26, 29)], [(0, 3)], [], []]
    assert collect_column_by_doc_id(
        result_df.withColumn("cut", remove_spans()), "cut"
    ) == ["Ünï \U0001f600 () stays; .", "", "clean", None]


def test_results_are_independent_of_shard_and_block_size_with_duplicates_and_long_text():
    passage = make_numbered_words(0, 13)
    texts = [f"{generate_text(1, 200_000)} {passage}", "la " * 50_000, *[passage] * 20]
    filler_items = [
        (item_id, f"filler {item_id}") for item_id in range(100, 100 + ITEMS_PER_BATCH)
    ]
    benchmark_df = items(
        (1, passage), *filler_items, (2, passage), (3, "la " * 14)
    ).coalesce(1)
    expected = [(13, ["1", "2"]), (50_000, ["3"]), *[(13, ["1", "2"])] * 20]
    for shard_bytes in (100, 10**7):
        rows = (
            find_contamination(
                make_documents_df(texts), benchmark_df, shard_bytes=shard_bytes
            )
            .orderBy("doc_id")
            .collect()
        )
        assert [(row.n_hit, row.item_ids) for row in rows] == expected
