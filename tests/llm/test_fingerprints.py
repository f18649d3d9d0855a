"""Tests for fingerprints based on consistent weighted sampling."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
)
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import likeness, compute_weighted_fingerprints

# Term frequency vectors for pairs of texts.
WEIGHTS = [
    ((1,), (3,)),
    ((1, 1, 0), (0, 1, 1)),
    ((40, 2, 1), (25, 9, 1)),
    ((1, 0), (0, 1)),
    ((500, 1), (400, 1)),
]
TRIALS = 40


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                f"w{case}-{trial}-{word} " * count for word, count in enumerate(counts)
            ),
        )
        for case, pair in enumerate(WEIGHTS)
        for trial in range(TRIALS)
        for side, counts in enumerate(pair)
    ]
    keys = ["pair", "trial", "side"]
    fingerprints_df = compute_weighted_fingerprints(
        spark.createDataFrame(rows, [*keys, "text"]), keys
    )
    similarity_df = fingerprints_df.groupBy("pair", "trial").agg(
        likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness")
    )
    for (left_counts, right_counts), (_, collision_rate) in zip(
        WEIGHTS, collect_sorted_rows(similarity_df.groupBy("pair").avg("likeness"))
    ):
        expected = sum(map(min, left_counts, right_counts)) / sum(
            map(max, left_counts, right_counts)
        )
        assert (
            abs(collision_rate - expected)
            <= 4 * math.sqrt(expected * (1 - expected) / (64 * TRIALS)) + 0.001
        )


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    documents_df = create_documents_from_texts(
        spark, [prose(count, count) for count in (1, 30, 700, 20_000)]
    )
    pruned = collect_sorted_rows(
        compute_weighted_fingerprints(documents_df, samples=16)
    )
    monkeypatch.setattr(fingerprints, "_CONTENDING_MEANS", 10**9)
    assert (
        collect_sorted_rows(compute_weighted_fingerprints(documents_df, samples=16))
        == pruned
    )


def test_edge_case_rows_get_one_fingerprint_per_key(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, " ".join(reversed(prose(60, "twice").upper().split()))),
    ]
    fingerprint_by_id = dict(
        collect_sorted_rows(
            compute_weighted_fingerprints(
                create_documents_df(spark, rows, "words", "term", "fingerprint"),
                samples=8,
            )
        )
    )
    assert fingerprint_by_id.keys() == {doc_id for doc_id, _ in rows} and {
        len(value) for value in fingerprint_by_id.values()
    } == {32}
    assert (
        fingerprint_by_id[1] == fingerprint_by_id[2] == fingerprint_by_id[3]
        and fingerprint_by_id[6] == fingerprint_by_id[8]
    )
    assert sorted(Counter(fingerprint_by_id.values()).values())[-3:] == [1, 2, 3]
    assert (
        compute_weighted_fingerprints(
            create_documents_df(spark, []), samples=8
        ).collect()
        == []
    )


def test_plan_aggregates_before_shuffle_and_has_no_python_udfs(spark, capsys):
    compute_weighted_fingerprints(
        spark.range(3).selectExpr("hash(id) AS doc_id", "'a b' AS text"), samples=2
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("partial_min")
        and "Python" not in plan
    )
