"""Exact frequent itemset mining for baskets with too many items to enumerate their subsets.

MLlib's FP-growth has no limit on itemset size, so 100 items that often co-occur produce 2**100 itemsets. Size-limited
itemsets are therefore mined level by level with bitmaps (Eclat): each itemset has one bit per basket, and two frequent
itemsets that differ only in their last item are intersected to generate a candidate for the next level.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from platemart.operators.lookups import Lookup
from platemart.operators.rules import ratio_at_least
from platemart.session import repartition_by_keys, get_parallelism
from platemart.sources.workspace import materialize

# Each bitmap row covers a block of 2,048 baskets. One column per 64-bit word lets intersections use codegen.
_BITMAP_WORD_COLUMNS = tuple(f"word{index}" for index in range(32))
_BLOCK_BITS = 11


def _build_item_bitmaps(baskets: DataFrame) -> DataFrame:
    """Build a basket membership bitmap per ``block`` and item. Itemsets are stored as a ``prefix`` and a ``last`` item."""
    indexed_df = materialize(
        baskets.select(monotonically_increasing_id().alias("number"), "items")
    )
    word_index = f"number DIV 64 % {len(_BITMAP_WORD_COLUMNS)}"
    bit_mask = "shiftleft(1L, int(number % 64))"
    word_exprs = (
        f"bit_or(IF({word_index} = {i}, {bit_mask}, 0)) AS {word}"
        for i, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    exploded_df = indexed_df.select("number", explode("items").alias("last"))
    bitmaps = exploded_df.groupBy(
        shiftright("number", _BLOCK_BITS).alias("block"), "last"
    ).agg(*map(expr, word_exprs))
    return bitmaps.withColumn("prefix", array().cast("array<string>"))


def _extend_itemsets(bitmaps: DataFrame) -> DataFrame:
    """Self-join to build bitmaps of itemsets one item larger. Each side has a row per itemset, so no item is a hot key."""
    left_df = repartition_by_keys(bitmaps, "block", "prefix").alias("one")
    right_df = left_df.alias("other").hint("shuffle_hash")
    intersections = (
        f"one.{word} & other.{word} AS {word}" for word in _BITMAP_WORD_COLUMNS
    )
    pairs_df = left_df.join(right_df, ["block", "prefix"]).filter(
        "one.last < other.last"
    )
    return pairs_df.selectExpr(
        "block", "other.last", *intersections, "prefix || array(one.last) AS prefix"
    )


def _find_itemsets_by_size(
    baskets: DataFrame, total_baskets: int, min_support: float, max_items: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent itemsets for each size from 2 to ``max_items``."""
    items = expr("prefix || array(last)")
    n_bits = expr(" + ".join(f"bit_count({word})" for word in _BITMAP_WORD_COLUMNS))
    bitmaps, levels = _build_item_bitmaps(baskets), []
    for size in range(2, max_items + 1):
        candidates = _extend_itemsets(materialize(bitmaps))
        support_counts = candidates.groupBy(items.alias("items")).agg(
            F.sum(n_bits).alias("n_baskets")
        )
        levels.append(
            materialize(
                support_counts.filter(
                    ratio_at_least("n_baskets", total_baskets, min_support)
                )
            )
        )
        if size < max_items:
            joined_df = Lookup(levels[-1], "items").attach(candidates, items)
            bitmaps = joined_df.filter("n_baskets IS NOT NULL").drop("n_baskets")
    return levels


def find_wide_frequent_itemsets(
    basket_items: DataFrame, min_support: float, max_items: int | None = 3
) -> DataFrame:
    """Return each frequent itemset as sorted ``items``, with its support count ``n_baskets`` and basket total ``n_all``.

    ``basket_items`` has a string ``item`` column; its other columns form the basket key. Rows are deduplicated and null
    items are dropped. Itemsets have at most ``max_items`` items; None removes the limit and uses FP-growth.
    Only frequent items are collected per basket, and there are at most (mean basket size / ``min_support``) of them.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"the support must be above 0 and at most 1, not {min_support}"
        )
    basket_keys = [name for name in basket_items.columns if name != "item"]
    basket_items = materialize(
        basket_items.select(*basket_keys, "item").filter("item IS NOT NULL").distinct()
    )
    total_baskets = basket_items.select(*basket_keys).distinct().count()
    counts = materialize(basket_items.groupBy("item").agg(count("*").alias("n_rows")))
    frequent_items = counts.filter(ratio_at_least("n_rows", total_baskets, min_support))
    filtered_df = (
        Lookup(frequent_items, "item")
        .attach(basket_items, col("item"), counts=counts)
        .filter("n_rows IS NOT NULL")
    )
    baskets = filtered_df.groupBy(*basket_keys).agg(collect_list("item").alias("items"))

    if max_items is None:
        # MLlib rounds its threshold in floating point, so lower it slightly and apply the exact filter afterwards.
        fp_growth = FPGrowth(
            minSupport=min_support * (1 - 1e-9),
            numPartitions=get_parallelism(basket_items.sparkSession),
        )
        itemsets = fp_growth.fit(materialize(baskets)).freqItemsets.filter(
            ratio_at_least("freq", total_baskets, min_support)
        )
        itemsets = materialize(
            itemsets.selectExpr("sort_array(items) AS items", "freq AS n_baskets")
        )
    else:
        itemsets = frequent_items.selectExpr(
            "array(item) AS items", "n_rows AS n_baskets"
        )
        for level in _find_itemsets_by_size(
            baskets, total_baskets, min_support, max_items
        ):
            itemsets = itemsets.union(level)
    return itemsets.withColumn("n_all", lit(total_baskets).cast("long"))
