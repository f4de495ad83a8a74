"""Association rule mining over individual sales and daily records."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    month,
)

from platemart.operators.rules import (
    RULE_COLUMNS,
    generate_candidate_rules,
    meets_min_confidence,
    summarize_itemsets,
    find_frequent_itemsets,
    lift_above,
    select_single_consequent_rules,
    round_rule_measures,
    get_top_rules,
)
from platemart.operators.sales import sales, sum_by, partial_count_by
from platemart.operators.statistics import value_counts
from platemart.operators.volumes import volume_column
from platemart.plans.daily.calendar import with_calendar_features
from platemart.plans.daily.modelling_tables import with_sales_level
from platemart.plans.daily.series import build_market_features
from platemart.plans.enrichment.brands import with_continent
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

log = logging.getLogger(__name__)

# Item name to source column mappings for sale-level and day-level baskets.
SALE_ITEMS = {
    "marche": "marche",
    "region": "continent",
    "energie": "energie",
    "mois": "mois",
    "marque": "marque",
}
DAY_ITEMS = {
    "TYPE_MARCHE": "marche",
    "SAISON": "saison",
    "EST_RAMADAN": "est_ramadan",
    "EST_WEEKEND": "est_weekend",
    "EST_VACANCES_SCOLAIRES": "est_vacances_scolaires",
    "EST_FIN_MOIS": "est_fin_mois",
    "EST_DEBUT_MOIS": "est_debut_mois",
    "VENTES_NIVEAU": "ventes_niveau",
}

CONTEXT_KINDS = ("marche", "region", "energie", "mois")
SALE_MIN_SUPPORT = 0.05
SALE_MIN_CONFIDENCE = 0.3

# Rule mining compares integer counts, so volumes are scaled to thousandths of a vehicle.
_VOLUME_SCALE = 1000

# Thresholds for all rules other than the sale-level ones.
MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.35
RELAXED_MIN_CONFIDENCE = 0.2
MIN_LIFT = 1.01
# Above this cardinality, a column identifies individual days rather than categories of days.
MAX_ITEM_CARDINALITY = 20


def _mine_sale_itemsets(
    spark: SparkSession, data_dir: str, kinds: Sequence[str], min_support: float
) -> DataFrame:
    """Return the frequent itemsets of the sales, with their vehicle count as ``n_sales``.

    Volumes are summed per item combination, and combinations whose net volume is not positive are excluded.
    """
    unknown_kinds = set(kinds) - set(SALE_ITEMS)
    if unknown_kinds:
        raise ValueError(
            f"unknown item kinds {sorted(unknown_kinds)}; choose from {', '.join(SALE_ITEMS)}"
        )
    sales_df = sales(read_table(spark, data_dir, "registrations")).withColumn(
        "mois", month("datv")
    )
    counts = partial_count_by(sales_df, "marche", "mois", labels=["marque", "energie"])
    baskets = with_continent(counts, read_table(spark, data_dir, "brand_origins"))
    item_columns = {kind: SALE_ITEMS[kind] for kind in kinds}
    if not volume_column(sales_df):
        return find_frequent_itemsets(
            baskets, item_columns, min_support, weight="ventes"
        ).withColumn("n_sales", col("n_baskets"))
    net_volumes = sum_by(baskets, *item_columns.values()).withColumn(
        "parts", expr(f"bigint(round(ventes * {_VOLUME_SCALE}))")
    )
    itemsets = find_frequent_itemsets(
        net_volumes.filter("parts > 0"), item_columns, min_support, weight="parts"
    )
    return itemsets.withColumn("n_sales", col("n_baskets") / _VOLUME_SCALE)


def _mine_sale_rules(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = CONTEXT_KINDS,
    min_support: float = SALE_MIN_SUPPORT,
    min_confidence: float = SALE_MIN_CONFIDENCE,
) -> DataFrame:
    return generate_candidate_rules(
        _mine_sale_itemsets(spark, data_dir, kinds, min_support)
    ).filter(meets_min_confidence(min_confidence) & lift_above(1))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.03
) -> DataFrame:
    """Find frequent sales itemsets of up to three items across market, region, energy, month and brand."""
    return summarize_itemsets(
        _mine_sale_itemsets(spark, data_dir, SALE_ITEMS, min_support), "n_sales"
    )


def registration_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = CONTEXT_KINDS,
    min_support: float = SALE_MIN_SUPPORT,
    min_confidence: float = SALE_MIN_CONFIDENCE,
    top: int = 10,
) -> DataFrame:
    """Mine rules between market, region of origin, energy and month over all sales, and publish the top rules."""
    rules = materialize(
        _mine_sale_rules(spark, data_dir, kinds, min_support, min_confidence)
    )
    OutputFolder(spark, output_dir).write("top_sales_rules", get_top_rules(rules, top))
    return rules.select(*RULE_COLUMNS)


def focus_brand_rules(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, top: int = 3
) -> DataFrame:
    """Return the top sales rules with a focus brand in the antecedent or consequent."""
    focus_items = lit([f"marque={brand}" for brand in study.focus_brands])
    rules = _mine_sale_rules(spark, data_dir, tuple(SALE_ITEMS))
    return get_top_rules(
        rules.filter(arrays_overlap(concat("given", "implied"), focus_items)), top
    )


def rule_network(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Convert the top sales rules to a graph edge list, with nodes numbered in order of first appearance."""
    cumulative_pairs = collect_list(array("antecedent", "consequent")).over(
        Window.orderBy("rule_rank")
    )
    edges = get_top_rules(_mine_sale_rules(spark, data_dir), top).withColumn(
        "nodes", array_distinct(flatten(cumulative_pairs))
    )
    return edges.selectExpr(
        "rule_rank",
        "antecedent",
        "consequent",
        "int(array_position(nodes, antecedent)) AS source_node",
        "int(array_position(nodes, consequent)) AS target_node",
        "lift",
    )


def _filter_items_by_cardinality(
    baskets: DataFrame, candidates: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``candidates`` whose column has between 2 and ``MAX_ITEM_CARDINALITY`` distinct values."""
    string_df = baskets.select(
        *(col(column).cast("string").alias(name) for name, column in candidates.items())
    )
    cardinalities = dict(
        value_counts(string_df, list(candidates))
        .groupBy("column_name")
        .agg(count("value"))
        .collect()
    )
    return {
        name: column
        for name, column in candidates.items()
        if 2 <= cardinalities.get(name, 0) <= MAX_ITEM_CARDINALITY
    }


def publish_context_rules(
    baskets: DataFrame,
    candidates: Mapping[str, str],
    output: OutputFolder,
    basket_type: str,
    top: int = 15,
) -> DataFrame:
    """Write ``<basket_type>_itemsets``, ``<basket_type>_rules`` and ``top_<basket_type>_rules``; return the top rules.

    ``baskets`` should be materialized, with one row per basket. ``candidates`` maps item names to columns.
    """
    item_columns = _filter_items_by_cardinality(baskets, candidates)
    if len(item_columns) < 2:
        log.warning(
            "rule mining is skipped: it needs two columns that vary and found %d",
            len(item_columns),
        )
        baskets = baskets.limit(0)
        item_columns = candidates
    itemsets = find_frequent_itemsets(baskets, item_columns, MIN_SUPPORT)
    rules = select_single_consequent_rules(
        itemsets, MIN_CONFIDENCE, RELAXED_MIN_CONFIDENCE, MIN_LIFT
    )
    top_rules = get_top_rules(rules, top)
    tables = {
        f"{basket_type}_itemsets": summarize_itemsets(itemsets),
        f"{basket_type}_rules": rules.select(*RULE_COLUMNS),
        f"top_{basket_type}_rules": round_rule_measures(top_rules),
    }
    output.write_all(**tables)
    return top_rules


def publish_day_rules(
    daily_df: DataFrame, output: OutputFolder, top: int = 15
) -> DataFrame:
    """Write the itemsets and rules for materialized daily rows with calendar flags, and return the top rules."""
    return publish_context_rules(
        with_sales_level(daily_df), DAY_ITEMS, output, "day", top
    )


def daily_context_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 15
) -> DataFrame:
    """Mine the top rules linking a day's market, season, calendar flags and sales level."""
    daily_sales = build_market_features(
        read_table(spark, data_dir, "registrations")
    ).select("jour", "marche", "ventes")
    daily_df = materialize(
        with_calendar_features(
            daily_sales, read_table(spark, data_dir, "calendar_periods")
        )
    )
    return publish_day_rules(daily_df, OutputFolder(spark, output_dir), top)
