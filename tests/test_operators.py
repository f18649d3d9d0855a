"""Tests for skew-resistant operators against brute-force reference implementations in plain Python."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.joins import null_safe_join, prune_by_keys
from tillhouse.operators.keysets import intersect_key_sets, build_key_set
from tillhouse.operators.ranking import quantiles, with_running_totals, top_per_group
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.storage.scratch import materialize


@pytest.fixture
def many_ranges(configure):
    """Disable shuffle partition coalescing so that one group spans several partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def generate_skewed_rows():
    rng = Random(1)
    return [
        (rng.choice(["hot"] * 6 + ["cold", None]), rng.randrange(-5, 40), key)
        for key in range(300)
    ]


def group_and_sort(rows):
    groups = defaultdict(list)
    for name, value, key in rows:
        groups[name].append((value, key))
    return {name: sorted(group_rows) for name, group_rows in groups.items()}


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    rows = generate_skewed_rows()
    expected = {}
    for group_rows in group_and_sort(rows).values():
        values, keys = zip(*group_rows)
        for position, (key, running_total, previous_value) in enumerate(
            zip(keys, accumulate(values), (None, *values)), 1
        ):
            expected[key] = (
                position,
                len(values),
                running_total,
                sum(values),
                previous_value,
            )

    df = create_local_dataframe(spark, rows, "name string, value int, key int")
    result_df = with_running_totals(
        df, ["name"], ["value", "key"], sums=["value"], previous=["value"]
    )
    columns = (
        "key",
        "position",
        "group_size",
        "value_running",
        "value_overall",
        "value_previous",
    )
    assert {
        key: tuple(metrics)
        for key, *metrics in collect_sorted_rows(result_df, *columns)
    } == expected


def test_quantiles_are_exact(spark, many_ranges):
    rows = generate_skewed_rows()
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = {
        name: [
            group_rows[math.ceil(probability * len(group_rows)) - 1][0]
            for probability in probabilities.values()
        ]
        for name, group_rows in group_and_sort(rows).items()
    }
    ranked_df = with_running_totals(
        create_local_dataframe(spark, rows, "name string, value int, key int"),
        ["name"],
        ["value", "key"],
    )
    result_df = ranked_df.groupBy("name").agg(*quantiles("value", probabilities))
    assert {name: values for name, *values in result_df.collect()} == expected


def test_top_per_group_returns_first_n_rows_of_each_group(spark):
    rows = generate_skewed_rows()
    top_df = top_per_group(
        create_local_dataframe(spark, rows, "name string, value int, key int"),
        ["name"],
        ["value", "key"],
        3,
    )
    expected_ranks = {
        key: rank
        for group_rows in group_and_sort(rows).values()
        for rank, (_, key) in enumerate(group_rows[:3], 1)
    }
    assert dict(collect_sorted_rows(top_df, "key", "place")) == expected_ranks


def test_null_safe_join_matches_null_keys(spark):
    rows_df = create_local_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "name string, key int"
    )
    totals_df = create_local_dataframe(
        spark, [(None, 10), ("a", 20)], "name string, total int"
    )
    assert collect_sorted_rows(null_safe_join(rows_df, totals_df, ["name"])) == [
        (None, 1, 10),
        ("a", 2, 20),
    ]


@pytest.mark.parametrize(
    "fresh, max_words, kept",
    [
        ([-3, 3, 700], 1000, [-3, 3, 700]),
        ([-3, 3, 700], 1, [-3, 3, 67, 700]),
        ([None, 5], 2, [None, 5]),
        ([None], 2, [None]),
        ([], 2, []),
    ],
)
def test_key_pruning_has_no_false_negatives_at_any_bitmap_size(
    spark, fresh, max_words, kept
):
    history_df, fresh = (
        create_local_dataframe(spark, zip(keys), "key bigint")
        for keys in ([None, -3, 3, 5, 67, 700], fresh)
    )
    assert (
        collect_sorted_values(prune_by_keys(history_df, fresh, "key", max_words), "key")
        == kept
    )


def test_bitmap_key_set_intersection_is_exact(spark):
    left_keys = {None, -(2**63), 2**63 - 1, 2**40, *range(-200, 200, 2)}
    right_keys = {None, -(2**63), 2**63 - 1, 2**40 + 1, *range(-199, 200, 3)}
    key_sets = (
        build_key_set(
            create_local_dataframe(spark, zip([*keys, *keys]), "key bigint"), "key"
        )
        for keys in (left_keys, right_keys)
    )
    assert collect_sorted_values(intersect_key_sets(*key_sets, "key"), "key") == [
        None,
        *sorted(left_keys & right_keys - {None}),
    ]


def test_key_set_packs_64_sequential_ids_per_row(spark):
    assert build_key_set(spark.range(6400), "id").count() == 100


def test_star_edge_count_is_linear_in_group_size(spark):
    accounts_df = spark.range(300).select(
        "id", F.when(F.col("id") < 200, "shared").alias("email")
    )
    assert collect_sorted_rows(build_star_edges(accounts_df, "id", ["email"])) == [
        (node, 0) for node in range(200)
    ]


def test_connected_components_handles_long_chains(spark):
    rng = Random(2)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]

    component_ids = {
        node: node for src, dst in edges if src != dst for node in (src, dst)
    }
    for _ in component_ids:
        for src, dst in edges:
            if src != dst:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
    assert (
        dict(
            connected_components(
                create_local_dataframe(spark, edges, "one bigint, other bigint")
            ).collect()
        )
        == component_ids
    )


@pytest.fixture(scope="module")
def baskets():
    """Return small baskets sharing a best seller, a few large baskets, and baskets of items only bought alone."""
    rng = Random(3)
    items = [-(2**63), -65, -1, *range(0, 130, 13), 2**63 - 1]
    small_baskets = [{0, *rng.sample(items, rng.randrange(4))} for _ in range(60)]
    return [
        *small_baskets,
        set(items),
        set(items[2:]),
        set(items[:9]),
        set(items[4:]),
        {777},
        {777},
        {888},
    ]


@pytest.fixture(scope="module")
def contents(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(
        create_local_dataframe(spark, rows, "basket bigint, item bigint")
    )


def count_frequent_itemsets(baskets, sizes, min_count):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def compute_edge_weights(baskets):
    weights = {item: Counter() for basket in baskets for item in basket}
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            weights[src][dst] += 1
    return weights
