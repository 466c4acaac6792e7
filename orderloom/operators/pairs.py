"""Frequent pair mining: items that co-occur in a minimum number of baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.skew.joins import skew_join
from orderloom.sources.scratch import materialize

ITEMS_PER_BLOCK = 64

PAIR_KEY = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame, min_count: int, block_items: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return frequent pairs ``item_a < item_b`` with their exact ``pair_count``.

    ``basket_items`` must contain distinct ``(basket, item)`` rows.

    Generating all pairs is quadratic in basket size, and most pairs in a very large basket occur
    nowhere else. Prefix filtering avoids this by pruning each item from its ``min_count - 1``
    largest baskets. No frequent pair is lost: both items occur in at least that many baskets
    larger than the smallest one they share, so that basket still generates the pair. Candidate
    pairs are then checked against the baskets their items were pruned from to complete the counts.

    Baskets with at most ``block_items`` items are cheap to process and are never pruned.
    """
    basket_items = materialize(_with_basket_size(basket_items))
    large_basket_items = basket_items.where(F.col("size") > block_items)

    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    pruned = (
        large_basket_items.withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_count)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held_from"))
    )
    pruned = materialize(pruned)
    unpruned = skew_join(large_basket_items, pruned, "item", "left")
    unpruned = unpruned.where("array_contains(held_from, basket) IS NOT TRUE").select(
        "basket", "item"
    )
    candidate_items = basket_items.where(F.col("size") <= block_items).unionByName(
        _with_basket_size(unpruned)
    )

    candidate_pairs = materialize(
        _pairs_by_block(candidate_items, block_items).groupBy(PAIR_KEY).count()
    )
    return (
        candidate_pairs.unionByName(
            _pruned_pair_occurrences(
                candidate_pairs, pruned, large_basket_items, min_count
            )
        )
        .groupBy(PAIR_KEY)
        .agg(F.sum("count").alias("pair_count"))
        .where(F.col("pair_count") >= min_count)
    )


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return skew_join(basket_items, sizes, "basket")


def _pairs_by_block(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Generate one row per basket and item pair, using blocks of bounded size.

    Each basket's items are hashed into blocks, and each pair of blocks forms a tile that can be
    processed by a separate task. A small basket fits in a single tile.
    """
    block_count = F.ceil(F.col("size") / block_items)
    tiles = (
        basket_items.withColumn("block", F.pmod(F.xxhash64("item"), block_count))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            F.expr("collect_list(IF(block = low, item, NULL)) AS low_items"),
            F.expr("collect_list(IF(block = high, item, NULL)) AS high_items"),
        )
    )
    return (
        tiles.withColumn("one", F.explode("low_items"))
        .withColumn("other", F.explode("high_items"))
        .where("low < high OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _pruned_pair_occurrences(
    candidate_pairs: DataFrame,
    pruned: DataFrame,
    basket_items: DataFrame,
    min_count: int,
) -> DataFrame:
    """Return a row with ``count`` 1 for each candidate pair occurrence skipped by pruning."""
    for item_col in PAIR_KEY:
        pruned_baskets = pruned.selectExpr(
            f"item AS {item_col}", f"held_from AS {item_col}_held_from"
        )
        candidate_pairs = skew_join(candidate_pairs, pruned_baskets, item_col)
    baskets = F.array_union("item_a_held_from", "item_b_held_from")
    probes = candidate_pairs.where(
        F.col("count") + F.size(baskets) >= min_count
    ).select(*PAIR_KEY, F.explode(baskets).alias("basket"))
    for item_col in PAIR_KEY:
        membership = basket_items.selectExpr("basket", f"item AS {item_col}")
        probes = skew_join(probes, membership, ["basket", item_col], "left_semi")
    return probes.select(*PAIR_KEY, F.lit(1).alias("count"))
