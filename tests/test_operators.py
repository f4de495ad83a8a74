"""Tests comparing operators with reference computations, including code paths that only run on large data."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id
from pytest import approx

from platemart.errors import InputError
from platemart.operators.accuracy import error_metrics
from platemart.operators.checks import repeated_ids, require_columns, require_coverage
from platemart.operators.lookups import BROADCAST_CONFIG_KEY, Lookup
from platemart.operators.numbering import with_row_number
from platemart.operators.ranking import bucket_top_categories
from platemart.operators.rules import (
    generate_candidate_rules,
    meets_min_confidence,
    find_frequent_itemsets,
    lift_above,
    get_top_rules,
)
from platemart.operators.series import fill_missing_days, fill_missing_months
from platemart.operators.statistics import exact_quantiles, quartile_label
from platemart.plans.daily.series import with_series_features
from platemart.plans.enrichment.segments import has_swapped_levels
from platemart.sources.literals import create_literal_df
from tests.support import to_pandas_df, to_sorted_tuples


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(offset)


def test_non_broadcast_lookup_avoids_skew_from_hot_and_null_keys(spark, setting):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS code"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS code", "-id AS value")
    assert Lookup(lookup_df, "code").fits_in_memory

    setting(BROADCAST_CONFIG_KEY, 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    lookup = Lookup(lookup_df, "code")
    joined = to_pandas_df(
        lookup.attach(skewed_df, col("code")).withColumn("task", spark_partition_id()),
        "id",
    )
    assert not lookup.fits_in_memory and list(joined.id) == list(range(30_000))
    assert joined.value.equals(-joined.code.where(joined.code < 20_000))
    assert joined.task.value_counts().max() < 30_000 / 4


def test_row_numbers_are_consecutive_for_ids_across_full_bigint_range(spark):
    rng = np.random.default_rng(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-20_000, 20_000, 3),
        *map(int, rng.integers(-(2**45), 2**45, 2000)),
    }
    numbered_df = with_row_number(
        create_literal_df(spark, [(value,) for value in ids], "id bigint"),
        "id",
        "number",
    )
    assert to_sorted_tuples(numbered_df, "number", "id") == list(
        enumerate(sorted(ids), 1)
    )


@pytest.mark.parametrize("limit", [3, 10_000])
def test_quantiles_are_exact_with_or_without_range_narrowing(spark, limit):
    values = [*np.random.default_rng(0).normal(size=1000), *[0.25] * 500]
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], "value double"
    )
    assert exact_quantiles(df, "value", [0.1, 0.5, 1], limit) == approx(
        list(np.quantile(values, [0.1, 0.5, 1])), rel=1e-12
    )
    assert exact_quantiles(df.limit(0), "value", [0.5], limit) is None


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 4, 5], "aabcd"), ([1, 1, 1, 1, 2, 3, 4], None), ([1, 2, 3], None)],
)
def test_quartile_labels_require_four_distinct_bins(spark, values, expected):
    df = create_literal_df(spark, [(value,) for value in values], "value double")
    labelled_rows = to_sorted_tuples(
        df.withColumn("level", quartile_label(df, "value", "abcd"))
    )
    assert [level for _, level in labelled_rows] == list(
        expected or [None] * len(values)
    )


def test_missing_days_are_zero_filled_forward_filled_and_interpolated(spark):
    counts_df = create_literal_df(
        spark,
        [("a", day(1), 2), ("a", day(4), 8)],
        "name string, jour date, ventes bigint",
    )
    filled = to_pandas_df(
        fill_missing_days(counts_df, ["name"], day(0), day(5)), "jour"
    )
    assert list(filled.zero_filled) == [0, 2, 0, 0, 8, 0]
    assert list(filled.forward_filled) == [0, 2, 2, 2, 8, 8]
    assert list(filled.interpolated) == [0, 2, 4, 6, 8, 8]


def test_fills_missing_months_across_year_boundary(spark):
    counts_df = create_literal_df(
        spark,
        [(date(2024, 11, 1), 1), (date(2025, 1, 1), 2)],
        "month_start date, ventes bigint",
    )
    assert to_sorted_tuples(fill_missing_months(counts_df, [])) == [
        (date(2024, 11, 1), 1),
        (date(2024, 12, 1), None),
        (date(2025, 1, 1), 2),
    ]


def test_outliers_are_replaced_by_weekly_moving_average_and_bounds_respect_fit_until(
    spark,
):
    daily_sales = [3] * 10 + [73] + [3] * 9 + [50] * 20
    daily_df = fill_missing_days(
        create_literal_df(
            spark,
            [(day(n), count) for n, count in enumerate(daily_sales)],
            "jour date, ventes bigint",
        ),
        [],
    )
    features = to_pandas_df(
        with_series_features(daily_df, [], fit_until=day(19)), "jour"
    )
    assert (features.ventes[10], features.ventes_lag1[11], features.ventes_ma7[11]) == (
        13,
        13,
        13,
    )
    assert not to_pandas_df(with_series_features(daily_df, [])).is_outlier.any()
    with pytest.raises(ValueError, match="gap_strategy"):
        with_series_features(daily_df, [], gap_strategy="guess")


def test_small_categories_are_bucketed_only_when_limit_is_exceeded(spark):
    counts_df = create_literal_df(
        spark, [("b", 5), ("a", 5), ("c", 4), ("d", 3)], "name string, ventes bigint"
    )
    assert to_sorted_tuples(bucket_top_categories(counts_df, "name", 3)) == [
        (1, "a", 5),
        (2, "b", 5),
        (3, "Autres", 7),
    ]
    assert to_sorted_tuples(bucket_top_categories(counts_df, "name", 4))[-1] == (
        4,
        "d",
        3,
    )


def test_percentage_errors_skip_zero_denominators(spark):
    df = create_literal_df(
        spark,
        [(1, 0, 0), (1, 0, 2), (1, 4, 6), (2, 0, 0)],
        "series int, actual double, predicted double",
    )
    metrics = [
        metric.alias(name)
        for name, metric in error_metrics("actual", "predicted").items()
    ]
    assert to_sorted_tuples(
        df.groupBy("series").agg(*metrics), "series", "smape", "mape"
    ) == [(1, approx(120), 50), (2, 0, 0)]


@pytest.mark.parametrize(("detailed_segments", "expected"), [(9, False), (10, True)])
def test_swapped_levels_are_detected_only_above_threshold(
    spark, detailed_segments, expected
):
    rows = [
        ("A-1" if i < detailed_segments else "A", "B-1" if i < 7 else "B")
        for i in range(10)
    ]
    assert (
        has_swapped_levels(
            create_literal_df(spark, rows, "segment string, sous_segment string")
        )
        is expected
    )


def test_association_rules_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [
        (a, a if rng.random() < 0.7 else None, int(rng.integers(3)))
        for a in map(int, rng.integers(3, size=200))
    ]
    baskets = [
        [f"{name}={value}" for name, value in zip("abc", row) if value is not None]
        for row in rows
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in (1, 2, 3)
        for subset in combinations(basket, size)
    )
    expected = set()
    for items, n in counts.items():
        for antecedent in (
            subset
            for size in range(1, len(items))
            for subset in combinations(items, size)
        ):
            consequent = tuple(item for item in items if item not in antecedent)
            if (
                n >= 10
                and Fraction(n, counts[antecedent]) >= Fraction(3, 10)
                and n * 200 > counts[antecedent] * counts[consequent]
            ):
                expected.add((" + ".join(antecedent), " + ".join(consequent)))

    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, rows, "a int, b int, c int"),
        dict(zip("abc", "abc")),
        0.05,
    )
    rules_df = generate_candidate_rules(itemsets_df).where(
        meets_min_confidence(0.3) & lift_above(1)
    )
    assert set(to_sorted_tuples(rules_df, "antecedent", "consequent")) == expected


def test_rule_ranking_is_exact_beyond_double_precision(spark):
    large_count = 10**15
    rules_df = create_literal_df(
        spark,
        [
            (name, "x", n, n + 1, 2 * large_count, 0.0, 0.0, 0.0)
            for name, n in (("a", large_count), ("b", large_count + 1))
        ],
        "antecedent string, consequent string, n_baskets bigint, n_given bigint, n_implied bigint,"
        "support double, confidence double, lift double",
    )
    assert to_sorted_tuples(get_top_rules(rules_df, 2), "rule_rank", "antecedent") == [
        (1, "b"),
        (2, "a"),
    ]


def test_data_quality_checks_raise_descriptive_errors(spark):
    df = create_literal_df(
        spark, [(1, "x", None), (1, None, None)], "id int, half string, never string"
    )
    assert (
        require_coverage(df, ["ID", "half"], "rows") is df
        and repeated_ids(df, "id") == 1
    )
    with pytest.raises(
        InputError, match="lacks columns: other; available: id, half, never"
    ):
        require_columns(df, ["id", "other"], "rows")
    with pytest.raises(InputError, match=r"under 50% filled: never \(0.0%\)"):
        require_coverage(df, ["half", "never"], "rows")
    with pytest.raises(InputError, match="has no rows"):
        require_coverage(df.limit(0), ["id"], "rows")
