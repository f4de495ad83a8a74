"""Market basket analysis of the vehicle models that companies sell together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from platemart.functions.text import label
from platemart.operators.rules import (
    MAX_ITEMS,
    RULE_MEASURES,
    summarize_itemsets,
    select_single_consequent_rules,
    round_rule_measures,
    get_top_rules,
)
from platemart.operators.sales import sales
from platemart.operators.wide_baskets import find_wide_frequent_itemsets
from platemart.plans.mining.associations import (
    MIN_CONFIDENCE,
    MIN_LIFT,
    RELAXED_MIN_CONFIDENCE,
    MIN_SUPPORT,
)
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table


def company_assortment_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top: int = 15,
) -> DataFrame:
    """Mine and publish frequent itemsets and rules for the models that companies sell together in a quarter.

    A basket contains every model one company sold in one quarter, regardless of volume, and may have hundreds of items.
    Each rule has one or two antecedents and one consequent; ``antecedent_2`` is empty for single-antecedent rules.
    """
    sales_df = sales(read_table(spark, data_dir, "registrations")).filter(
        "societe IS NOT NULL"
    )
    basket_items = sales_df.select(
        "societe",
        trunc("datv", "quarter").alias("quarter"),
        label("typ_com").alias("item"),
    )
    itemsets = find_wide_frequent_itemsets(basket_items, min_support, MAX_ITEMS)
    rules = select_single_consequent_rules(
        itemsets, min_confidence, RELAXED_MIN_CONFIDENCE, MIN_LIFT
    )
    rule_exprs = (
        "given[0] AS antecedent_1",
        "coalesce(get(given, 1), '') AS antecedent_2",
        "consequent",
    )
    written_tables = OutputFolder(spark, output_dir).write_all(
        assortment_itemsets=summarize_itemsets(itemsets),
        assortment_rules=rules.selectExpr(*rule_exprs, "n_baskets", *RULE_MEASURES),
        top_assortment_rules=round_rule_measures(get_top_rules(rules, top)),
    )
    return written_tables["assortment_rules"]
