"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
    words,
)
from tillhouse.llm import jaccard, signature_trees
from tillhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tillhouse.llm.queries import near_duplicate_classes
from tillhouse.llm.signature_trees import find_similar_pairs


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def compute_reference_clusters(texts):
    """Return (index, shingle count, lowest index in its connected component, link count) for each text."""
    sets = [shingles(text) for text in texts]
    adjacency = [[] for _ in texts]
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            adjacency[a].append(b)
            adjacency[b].append(a)
    component_ids = {}
    for root in range(len(sets)):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += adjacency[node]
    return [
        (node, len(sets[node]), component_ids[node], len(adjacency[node]))
        for node in range(len(sets))
    ]


def mutate_words(base_words, num_edits, seed):
    rng = Random(seed)
    mutated_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        mutated_words[position] = f"edit{seed}"
    return " ".join(mutated_words)


def generate_edge_case_texts():
    """Generate a large cluster near the threshold, a chain, pairs at and just below it, shared boilerplate and short texts."""
    base_words = words(150, "base")
    chain_words = words(200, "drift")
    boundary_words = words(104, "exact")
    texts = [mutate_words(base_words, seed % 5, seed) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [f"{prose(70, 'footer')} {prose(seed, seed)}" for seed in range(4, 24)]
    texts += ["a b", "A\tB ", "b a", "É", "é", "", None, "x " * 5, "x " * 90]
    return Random(0).sample(texts, len(texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=2, max_size=40),
    st.integers(0, 39),
    st.integers(1, 10),
)
def test_signature_tree_pairs_match_brute_force(sets, split, threshold_tenths):
    split, threshold = split % len(sets) or None, Fraction(threshold_tenths, 10)
    pair_batches = find_similar_pairs(
        pa.array(map(list, sets)), np.array(list(map(len, sets))), threshold, split
    )
    assert sorted(
        pair for a, b in pair_batches for pair in zip(a.tolist(), b.tolist())
    ) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (split is None or a < split <= b)
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_signature_trees_prune_most_candidate_pairs(monkeypatch):
    candidate_counts = []
    original_may_reach = signature_trees._may_reach
    monkeypatch.setattr(
        signature_trees,
        "_may_reach",
        lambda *args: candidate_counts.append(len(args[1]))
        or original_may_reach(*args),
    )
    duplicate_sets = pa.array(
        [list(range(10 * (row // 2), 10 * (row // 2) + 10)) for row in range(1000)]
    )
    assert (
        sum(
            len(a)
            for a, _ in find_similar_pairs(
                duplicate_sets, np.full(1000, 10), Fraction(4, 5)
            )
        )
        == 500
    )
    assert sum(candidate_counts) < 5000


def test_clusters_and_link_counts_match_reference_across_many_tiles(spark):
    texts = generate_edge_case_texts()
    clusters_df = cluster_near_duplicates(
        create_documents_from_texts(spark, texts), count_links=True, tile_weight=3000
    )
    assert collect_sorted_rows(clusters_df) == compute_reference_clusters(texts)


def test_clusters_match_reference_when_already_connected_pairs_are_skipped(spark):
    texts = generate_edge_case_texts()
    clusters_df = cluster_near_duplicates(
        create_documents_from_texts(spark, texts), tile_weight=1200
    )
    assert collect_sorted_rows(clusters_df) == [
        row[:3] for row in compute_reference_clusters(texts)
    ]


@pytest.fixture
def visits(monkeypatch):
    """Record the number of tile pairs in each traversal."""
    tile_pair_counts = []
    original_traversed = jaccard._traversed
    monkeypatch.setattr(
        jaccard,
        "_traversed",
        lambda *args: tile_pair_counts.append(args[2].count())
        or original_traversed(*args),
    )
    return tile_pair_counts


def test_clique_links_are_counted_without_pairwise_comparisons(spark, visits):
    texts = [f"{prose(100, 'group')} visitor{i % 500}" for i in range(600)]
    clusters_df = cluster_near_duplicates(
        create_documents_from_texts(spark, texts), count_links=True, tile_weight=3520
    )
    assert (
        collect_sorted_rows(clusters_df, "component_id", "n_links") == [(0, 599)] * 600
    )
    assert sum(visits) == 0


def test_large_cluster_is_connected_with_linear_work_without_clique_detection(
    spark, monkeypatch, visits
):
    original_cliques = jaccard._cliques
    monkeypatch.setattr(
        jaccard, "_cliques", lambda *args: original_cliques(*args).limit(0)
    )
    texts = [f"{prose(100, 'group')} visitor{i}" for i in range(600)]
    assert set(
        collect_sorted_values(
            cluster_near_duplicates(
                create_documents_from_texts(spark, texts), tile_weight=3520
            ),
            "component_id",
        )
    ) == {0}
    assert sum(visits) == 60 + 59


def test_export_document_clusters_match_reference(spark, small_export):
    texts = list(
        read_pandas_table(small_export, "documents").sort_values("doc_id").text
    )
    assert collect_sorted_rows(
        near_duplicate_classes(spark, str(small_export))
    ) == compute_reference_clusters(texts)


def test_clustering_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, prose(40, "two of two")), (10, prose(30, "no id"))]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows, "size", "node", "text_key", "component_id"),
        count_links=True,
    )
    assert clusters_df.count() == len(rows)
    linked_rows = collect_sorted_rows(
        clusters_df.where("n_links > 0 OR NOT doc_id <=> component_id"),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert linked_rows == [
        (None, 10, 1),
        (6, 6, 1),
        (6, 6, 1),
        (7, 7, 1),
        (9, 7, 1),
        (10, 10, 1),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    extra_columns = ("count", "stays", "text_key")
    rows = [
        *EDGE_CASE_ROWS,
        (9, prose(40, "two of two") + " more"),
        (None, prose(60, "twice")),
        (None, prose(30, "no id")),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, *extra_columns)
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        create_documents_df(spark, set(EDGE_CASE_ROWS), *extra_columns)
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(create_documents_df(spark, []), Fraction(0))
