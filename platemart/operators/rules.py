"""Exact frequent itemsets and association rules for small baskets.

Identical baskets are aggregated before their subsets are enumerated, so cost scales with the number of distinct
baskets rather than rows. Thresholds and sorting use exact fractions of integer counts, never rounded ratios.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, desc, expr, lit, row_number, size

from platemart.sources.workspace import materialize

MAX_ITEMS = 3
RULE_MEASURES = ("support", "confidence", "lift")
RULE_COLUMNS = ("antecedent", "consequent", *RULE_MEASURES)


def _decimal_product_sql(left: str | int, right: str | int) -> str:
    return f"(CAST({left} AS decimal(19, 0)) * CAST({right} AS decimal(19, 0)))"


def ratio_at_least(numerator: str, denominator: str | int, threshold: float) -> Column:
    """Return a predicate for ``numerator / denominator >= threshold``, treating ``threshold`` as a decimal."""
    fraction = Fraction(str(threshold)).limit_denominator(10**12)
    return expr(
        f"{_decimal_product_sql(numerator, fraction.denominator)} >= {_decimal_product_sql(denominator, fraction.numerator)}"
    )


def _fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build a sort key for a ratio of counts: its integer part and 36 decimals, enough to distinguish any two."""
    quotient_exprs = []
    for _ in range(3):
        quotient_exprs.append(f"{numerator} DIV {denominator}")
        numerator = _decimal_product_sql(f"{numerator} % {denominator}", 10**18)
    return expr(f"array({', '.join(quotient_exprs)})")


def format_itemset(items_col: str) -> Column:
    """Format a sorted array of items as a single string."""
    return array_join(items_col, " + ")


def find_frequent_itemsets(
    df: DataFrame, item_cols: Mapping[str, str], min_support: float, weight: str = "1"
) -> DataFrame:
    """Return every sorted itemset of up to three items that meets ``min_support``.

    Each itemset has its basket count in ``n_baskets`` and the total number of baskets in ``n_all``.

    ``item_cols`` maps an item name to its column. Each row represents ``weight`` baskets of its non-null
    ``name=value`` items. At most (subsets per basket) / ``min_support`` itemsets qualify, regardless of row count.
    """
    value_exprs = (
        expr(f"CAST({column} AS string) AS value{i}")
        for i, column in enumerate(item_cols.values())
    )
    basket_sql = ", ".join(
        f"concat('{name}=', value{i})" for i, name in enumerate(item_cols)
    )
    extended_sets_sql = f"transform(filter(sets, held -> size(held) < {MAX_ITEMS}), held -> held || array(item))"
    subsets_sql = f"aggregate(basket, array(CAST(array() AS array<string>)), (sets, item) -> sets || {extended_sets_sql})"
    counts_df = materialize(
        df.groupBy(*value_exprs)
        .agg(expr(f"sum({weight}) AS n_baskets"))
        .selectExpr(
            f"sort_array(array_compact(array({basket_sql}))) AS basket", "n_baskets"
        )
        .selectExpr(f"explode({subsets_sql}) AS items", "n_baskets")
        .groupBy("items")
        .agg(F.sum("n_baskets").alias("n_baskets"))
    )
    # Every basket contains the empty itemset, so the maximum count is the total number of baskets.
    total_baskets = counts_df.selectExpr("coalesce(max(n_baskets), 0)").first()[0]
    itemsets_df = counts_df.withColumn("n_all", lit(total_baskets).cast("long"))
    return itemsets_df.filter(
        (size("items") > 0) & ratio_at_least("n_baskets", "n_all", min_support)
    )


def summarize_itemsets(
    itemsets_df: DataFrame, count_col: str = "n_baskets"
) -> DataFrame:
    """Format :func:`find_frequent_itemsets` output as ``itemset``, ``n_items``, ``count_col`` and ``support``."""
    return itemsets_df.select(
        format_itemset("items").alias("itemset"),
        size("items").alias("n_items"),
        count_col,
        expr("n_baskets / n_all AS support"),
    )


def generate_candidate_rules(
    itemsets_df: DataFrame, one_implied: bool = False
) -> DataFrame:
    """Split each itemset into every antecedent (``given``) and consequent (``implied``), and add the rule measures."""
    mask_filter_template = "filter(items, (item, place) -> getbit(mask, place) = {})"
    rules_df = (
        itemsets_df.filter("size(items) > 1")
        .withColumn("mask", expr("explode(sequence(1, shiftleft(1, size(items)) - 2))"))
        .selectExpr(
            f"{mask_filter_template.format(1)} AS given",
            f"{mask_filter_template.format(0)} AS implied",
            "n_baskets",
            "n_all",
        )
        .filter("size(implied) = 1" if one_implied else "true")
    )
    for side in ("given", "implied"):
        rules_df = rules_df.join(
            itemsets_df.selectExpr(f"items AS {side}", f"n_baskets AS n_{side}"), side
        )
    return rules_df.withColumns(
        {
            "antecedent": format_itemset("given"),
            "consequent": format_itemset("implied"),
            "support": expr("n_baskets / n_all"),
            "confidence": expr("n_baskets / n_given"),
            "lift": expr("(double(n_baskets) * n_all) / (double(n_given) * n_implied)"),
        }
    )


def meets_min_confidence(min_confidence: float) -> Column:
    """Return a predicate for rules whose confidence is at least ``min_confidence``."""
    return ratio_at_least("n_baskets", "n_given", min_confidence)


def lift_above(threshold: float) -> Column:
    """Return a predicate for rules whose lift exceeds ``threshold``."""
    fraction = Fraction(str(threshold))
    observed_sql = _decimal_product_sql("n_baskets", "n_all")
    expected_sql = _decimal_product_sql("n_given", "n_implied")
    return expr(
        f"{observed_sql} * {fraction.denominator} > {expected_sql} * {fraction.numerator}"
    )


def select_single_consequent_rules(
    itemsets_df: DataFrame,
    min_confidence: float,
    fallback_confidence: float,
    min_lift: float,
) -> DataFrame:
    """Return the rules with a single-item consequent and a lift above ``min_lift``.

    Rules must meet ``min_confidence``. If no candidate does, regardless of lift, ``fallback_confidence`` is used.
    """
    candidates_df = materialize(generate_candidate_rules(itemsets_df, one_implied=True))
    use_fallback = candidates_df.filter(meets_min_confidence(min_confidence)).isEmpty()
    return candidates_df.filter(
        meets_min_confidence(fallback_confidence if use_fallback else min_confidence)
        & lift_above(min_lift)
    )


def round_rule_measures(rules_df: DataFrame) -> DataFrame:
    """Round support, confidence and lift to four decimals for display."""
    return rules_df.withColumns(
        {measure: F.round(measure, 4) for measure in RULE_MEASURES}
    )


def get_top_rules(rules_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rules with their ``rule_rank``, by lift, confidence, support and then rule text."""
    sortable_df = rules_df.withColumns(
        {
            "inverse_lift": _fraction_sort_key(
                _decimal_product_sql("n_given", "n_implied"), "n_baskets"
            ),
            "inverse_confidence": _fraction_sort_key("n_given", "n_baskets"),
        }
    )
    order_by = (
        "inverse_lift",
        "inverse_confidence",
        desc("n_baskets"),
        "antecedent",
        "consequent",
    )
    rank = row_number().over(Window.orderBy(*order_by))
    return (
        sortable_df.orderBy(*order_by)
        .limit(top_n)
        .select(rank.alias("rule_rank"), *RULE_COLUMNS)
    )
