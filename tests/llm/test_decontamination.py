"""Tests for sliding-window SimHash, the Hamming index and benchmark item matching. The items are synthetic."""

import re

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
    words,
)
from tillhouse.llm.decontamination import drop_contaminated, find_benchmark_items
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.llm.simhash import MAX_WINDOW, HammingIndex, window_fingerprints

BITS = np.arange(64, dtype=np.uint64)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items, "size", "position").withColumnRenamed(
        "doc_id", "item_id"
    )


def get_matched_item_ids(documents_df, benchmark_df, **options):
    matches_df = find_benchmark_items(documents_df, benchmark_df, **options)
    return [
        item_ids
        for _, item_ids in collect_sorted_rows(matches_df, "doc_id", "matches.item_id")
    ]


def test_window_fingerprints_match_reference_weighted_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 9000, np.uint64)
    weights = rng.integers(1, 9, 9000)
    weighted_bits = (
        2 * (hashes[:, None] >> BITS & np.uint64(1)).astype(int) - 1
    ) * weights[:, None]
    prefix_sums = np.cumsum(np.vstack([np.zeros(64, int), weighted_bits]), axis=0)
    for size, actual in window_fingerprints(
        hashes, weights, [1, 14, MAX_WINDOW]
    ).items():
        assert np.array_equal(
            actual,
            ((prefix_sums[size:] > prefix_sums[:-size]).astype(np.uint64) << BITS).sum(
                axis=1
            ),
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        (np.uint64(1) << rng.permutation(BITS)[: i % 12]).sum() for i in range(3000)
    ]
    queries = rng.choice(indexed, 3000) ^ np.array(flip_masks)
    actual_pairs = {
        pair
        for query, entry in HammingIndex(indexed, radius).search(queries)
        for pair in zip(query, entry)
    }
    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def test_matches_copies_at_any_position_but_not_reordered_or_split_items(spark):
    item_words = words(60, "item")
    long_item = prose(5000, "huge")
    texts = [
        f"{LONG_TEXT} {' '.join(item_words)}",
        "Quiz: " + ",\n".join(item_words).upper() + f"? {prose(5, 'short')}",
        " ".join(item_words[4:-3]),
        f"{prose(9, 1)} {' '.join(item_words[:30])} inserted {' '.join(item_words[30:])} {prose(9, 2)}",
        f"{prose(9, 3)} {long_item}",
        " ".join(sorted(item_words)),
        " ".join(item_words[:30]),
        " ".join(item_words[30:]),
        f"{' '.join(item_words[:30])} {prose(60, 4)} {' '.join(item_words[30:])}",
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, " ".join(item_words)), (2, prose(5, "short")), (3, long_item)]
    )
    assert get_matched_item_ids(
        create_documents_from_texts(spark, texts), benchmark_df
    ) == [[1], [1, 2], [1], [1], [3], [], [], [], []]
    assert find_benchmark_items(
        create_documents_from_texts(spark, texts[:1]), benchmark_df
    ).first().matches == [(1, 1.0, 120_000)]


def test_matches_copies_with_one_changed_word_across_multiple_blocks(spark):
    items = [words(45 + item_id % 30, item_id) for item_id in range(100)]
    texts = [
        " ".join([*words(7, item), *item[:20], "changed", *item[21:]]) for item in items
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert get_matched_item_ids(
        create_documents_from_texts(spark, texts), benchmark_df, block_bytes=15_000
    ) == [[item_id] for item_id in range(100)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS, "matches")
    items = [
        (1, None),
        (2, ""),
        (3, "12 34"),
        (None, prose(30, "no id")),
        *[(5, prose(60, "twice"))] * 2,
    ]
    matches_df = find_benchmark_items(
        documents_df, create_benchmark_df(spark, items)
    ).where("size(matches) > 0")
    assert collect_sorted_rows(matches_df, "doc_id", "matches.item_id") == [
        (None, [None]),
        (6, [5]),
        (6, [5]),
    ]
    decontaminated_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, items)
    )
    assert collect_sorted_values(decontaminated_df, "matches") == ["extra"] * (
        len(EDGE_CASE_ROWS) - 3
    )
    assert collect_sorted_rows(
        drop_contaminated(documents_df, create_benchmark_df(spark, []))
    ) == collect_sorted_rows(documents_df)
    assert (
        get_matched_item_ids(
            create_documents_df(spark, []), create_benchmark_df(spark, items[:3])
        )
        == []
    )


def test_flags_export_documents_containing_an_item_verbatim(spark, medium_export):
    def normalize_texts(texts):
        return [f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} " for text in texts]

    documents_pdf = read_pandas_table(medium_export, "documents")
    items = normalize_texts(read_pandas_table(medium_export, "benchmark").text)
    expected = sorted(
        documents_pdf.doc_id[
            [
                any(item in text for item in items)
                for text in normalize_texts(documents_pdf.text)
            ]
        ]
    )
    contaminated_df = benchmark_contamination(spark, str(medium_export)).where(
        "contaminated"
    )
    assert expected and collect_sorted_values(contaminated_df, "doc_id") == expected
