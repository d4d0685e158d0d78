"""Test generic operators against brute-force references and check their plans under key skew."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.operators.clipping import sigma_clip
from stridelake.operators.components import find_connected_components
from stridelake.operators.joins import label_changes, lookup_join, semi_join, anti_join
from stridelake.operators.ordering import with_running_total
from stridelake.operators.quantiles import exact_quantiles
from stridelake.session import create_dataframe
from tests.comparing import get_final_plan, collect_sorted

QUANTILES = {"least": 0.0, "lower": 0.25, "middle": 0.5, "p95": 0.95, "most": 1.0}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "one value": [4.0],
        "far apart": [0.0, 1e18],
        "ties": [1.0] * 300 + [0.0, 2.0],
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(100)],
        None: [rng.gauss(0, 1000) for _ in range(1001)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    result_df = exact_quantiles(
        create_dataframe(spark, rows, "g string, v double"), ["g"], "v", QUANTILES
    )
    assert {group: quantiles for group, *quantiles in result_df.collect()} == {
        group: pytest.approx(
            list(np.quantile(values, list(QUANTILES.values()))), rel=1e-13
        )
        for group, values in groups.items()
    }


def test_quantiles_per_level_include_rows_at_or_above_level(spark):
    rng = random.Random(4)
    rows = [(1, rng.choice([1, 3, 4]), float(rng.randrange(50))) for _ in range(200)]
    df = create_dataframe(spark, rows, "g int, level int, v double")
    result_df = exact_quantiles(df, ["g"], "v", {"middle": 0.5}, level="level")
    assert collect_sorted(result_df, "level", "middle") == [
        (level, np.median([v for _, row_level, v in rows if row_level >= level]))
        for level in range(1, 5)
    ]


def test_running_total_accumulates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).repartition(5)
    totals_df = with_running_total(df, "total", F.expr("id % 7 - 2"), [F.desc("id")])
    expected = accumulate(number % 7 - 2 for number in reversed(range(1000)))
    assert [total for _, total in reversed(collect_sorted(totals_df))] == list(expected)


def test_connected_components_of_chain_ring_and_star_graphs(spark, configure):
    # Use tiny Arrow batches so the chains must be resolved by the distributed iterations.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = random.Random(5)
    chain = rng.sample(range(40), 40)
    ring = rng.sample(range(100, 110), 10)
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        (7, 7),
        (500, 500),
    ]
    edges += [(299, spoke) for spoke in range(200, 299)] * 2
    expected = [
        (node, node // 100 * 100) for node in sorted({*chain, *ring, *range(200, 300)})
    ]
    components_df = find_connected_components(
        create_dataframe(spark, edges, "a int, b int")
    )
    assert collect_sorted(components_df) == [
        (node, parent) for node, parent in expected if node != parent
    ]


def reference_sigma_clip(values: list[int]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                pytest.approx(float(mean)),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


def test_sigma_clip_matches_exact_reference(spark):
    rng = random.Random(6)
    samples = {1: [7] * 30}
    # The last value is exactly three standard deviations from the mean; one more row makes it an outlier.
    samples[2], samples[3] = [1] * 9 + [2**31 - 1], [1] * 10 + [2**31 - 1]
    samples[4] = [rng.randrange(9000, 9100) for _ in range(60)] + [1, 10**5, 10**7]
    samples[6], samples[7] = [2**31 - 1] * 9 + [-(2**31)], [-5] * 10 + [-6]
    for key in range(8, 60):
        samples[key] = [
            int(rng.paretovariate(2)) - key for _ in range(rng.randint(9, 40))
        ]
    rows = [(key, value) for key, values in samples.items() for value in values]
    df = create_dataframe(spark, [*rows, (None, 1), (5, None)], "k bigint, v int")
    result_df = sigma_clip(df, "k", "v")
    assert "Python" not in get_final_plan(result_df)
    assert collect_sorted(result_df) == [
        (key, *reference_sigma_clip(values)) for key, values in samples.items()
    ]


def test_null_keys_match_in_semi_and_anti_joins_but_not_lookup_join(spark):
    left_df = create_dataframe(spark, [(1,), (2,), (None,)], "k int")
    right_df = create_dataframe(spark, [(1, "a"), (None, "b")], "k int, v string")
    assert collect_sorted(semi_join(left_df, right_df, ["k"])) == [(None,), (1,)]
    assert collect_sorted(anti_join(left_df, right_df, ["k"])) == [(2,)]
    assert collect_sorted(lookup_join(left_df, right_df, ["k"])) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


def test_label_changes_uses_null_safe_equality(spark):
    before_df = create_dataframe(spark, [(1, None), (2, None)], "k int, v string")
    after_df = create_dataframe(
        spark, [(1, None), (2, "x"), (3, None)], "k int, v string"
    )
    changes_df = label_changes(before_df, after_df, ["k"])
    assert collect_sorted(changes_df, "k", "change") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ids_df = spark.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id % 997) AS k", "hash(id) AS v")
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("k").agg(F.max("v").alias("most")), ["k"]
    )
    assert "skew=true" in get_final_plan(joined_df.selectExpr("count_if(v <=> most)"))
