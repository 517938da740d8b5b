"""Top co-occurring items for each item, with exact counts for any basket size.

An item's partners are found by *expanding* its baskets into item pairs, which produces n rows per
item for a basket of n items. That is fine for small baskets but infeasible for very large ones, so
each item *defers* its largest baskets instead of expanding them:

- Partners found by expansion are looked up in the deferred baskets to complete their counts.
- Any other partner shares only deferred baskets. The top such partners are the same for all items
  that defer the same baskets, so they are computed once per combination of deferred baskets.

A very large basket is then scanned once per combination that ends with it, and only once if it is
the largest. An item defers baskets in descending size order for as long as that is cheaper than
expanding them: while the number of items sharing the combination exceeds its number of baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr

from depotlens.functions.ordering import descending
from depotlens.operators.joins import lookup
from depotlens.operators.partitioning import salt_bucket, shuffle_partitions
from depotlens.operators.ranking import top_k_per_group
from depotlens.sources.workspace import delete_materialized, materialize

MAX_SMALL_BASKET_SIZE = 512


def top_cooccurring_items(
    links: DataFrame, k: int, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each item's top ``k`` partners as ``item``, ``partner_rank``, ``partner``, ``shared``.

    ``links`` must contain distinct (``basket``, ``item``) pairs. Ties go to the smaller partner ID.
    Baskets above ``size_threshold`` use a different algorithm, which does not affect the result.
    """
    large_baskets = materialize(
        links.groupBy("basket").count().filter(f"count > {size_threshold}")
    )
    if large_baskets.isEmpty():
        pair_counts = (
            _expand_small_baskets(links)
            .groupBy("item", "partner")
            .agg(count("*").alias("shared"))
        )
    else:
        links_with_size = lookup(
            links, large_baskets, "basket", "left", spread_by="item"
        )
        large_basket_links = materialize(links_with_size.filter("count IS NOT NULL"))
        pairs = _expand_small_baskets(links_with_size.filter("count IS NULL"))
        pair_counts = _count_with_large_baskets(
            pairs, large_basket_links, k, size_threshold
        )
    non_self_pairs = pair_counts.filter("item != partner")
    ranked = top_k_per_group(
        non_self_pairs, ["item"], descending("shared", "partner"), k, "partner_rank"
    )
    return ranked.select("item", "partner_rank", "partner", "shared")


def _expand_small_baskets(links: DataFrame) -> DataFrame:
    baskets = links.groupBy("basket").agg(collect_list("item").alias("members"))
    exploded = baskets.selectExpr("explode(members) AS item", "members")
    return exploded.selectExpr("item", "explode(members) AS partner")


def _count_with_large_baskets(
    pairs: DataFrame, links: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return exact co-occurrence counts for every candidate for an item's top ``k`` partners."""
    running_window = (
        "OVER (PARTITION BY item ORDER BY count DESC, basket ROWS UNBOUNDED PRECEDING)"
    )
    ranked = links.selectExpr(
        "item",
        "basket",
        f"count(*) {running_window} place",
        f"bit_xor(xxhash64(basket)) {running_window} path",
    )
    ranked = materialize(ranked)
    frequent_prefixes = (
        ranked.groupBy("path", "place").count().filter("count > place").select("path")
    )
    deferred_links = materialize(
        lookup(ranked, frequent_prefixes, "path", "left_semi", spread_by="item")
    )
    delete_materialized(ranked)
    sorted_baskets = expr(
        "sort_array(collect_list(struct(place, basket))).basket AS aside"
    )
    deferred_baskets = materialize(deferred_links.groupBy("item").agg(sorted_baskets))
    blocks = materialize(
        links.groupBy(
            "basket",
            salt_bucket(["item"], f"ceil(count / {block_size})").alias("block"),
        ).agg(collect_list("item").alias("members"))
    )

    links_to_expand = links.join(
        deferred_links, ["item", "basket"], "left_anti"
    ).select("item", "basket")
    pairs = pairs.unionByName(_expand_large_baskets(links_to_expand, blocks, "item"))

    # The last basket in a prefix of ``aside`` (the deferred baskets) is the smallest one shared.
    prefixes = deferred_baskets.selectExpr(
        "item", "aside", "posexplode(aside) AS (place, basket)"
    ).selectExpr("item", "slice(aside, 1, place + 1) AS aside", "basket")
    members = _expand_large_baskets(
        prefixes.select("aside", "basket").distinct(), blocks, "aside"
    )
    overlaps = _count_in_deferred_baskets(members, links, ["aside", "partner"])
    # Keep k + 1 rows because an item may appear as its own partner.
    top_partners = materialize(
        top_k_per_group(overlaps, ["aside"], descending("shared", "partner"), k + 1)
    )
    deferred_candidates = lookup(prefixes, top_partners, "aside", spread_by="item")

    partial_counts = materialize(
        pairs.selectExpr("item", "partner", "1L AS shared")
        .union(deferred_candidates.selectExpr("item", "partner", "0L"))
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )
    candidates = lookup(partial_counts, deferred_baskets, "item", spread_by="partner")
    counts = partial_counts.unionByName(
        _count_in_deferred_baskets(candidates, links, ["item", "partner"])
    )
    return counts.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))


def _expand_large_baskets(df: DataFrame, blocks: DataFrame, key_col: str) -> DataFrame:
    """Pair each ``key_col`` value with every member of its basket, joining block by block."""
    last_blocks = blocks.groupBy("basket").agg(F.max("block").alias("last_block"))
    block_keys = lookup(df, last_blocks, "basket", spread_by=key_col)
    block_keys = block_keys.selectExpr(
        key_col, "basket", "explode(sequence(0, last_block)) AS block"
    )
    # Also partition by key_col so that the rows joining to a block don't all land in one task.
    block_keys = block_keys.repartition(
        shuffle_partitions(block_keys.sparkSession), key_col, "basket", "block"
    )
    joined = lookup(block_keys, blocks, ["basket", "block"], spread_by=key_col)
    return joined.selectExpr(key_col, "explode(members) AS partner")


def _count_in_deferred_baskets(
    candidates: DataFrame, links: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count the baskets in ``aside`` that contain each candidate's ``partner``, omitting zeros."""
    candidate_baskets = candidates.select(*group_cols, explode("aside").alias("basket"))
    memberships = links.selectExpr("basket", "item AS partner")
    matched = lookup(
        candidate_baskets,
        memberships,
        ["basket", "partner"],
        "left_semi",
        spread_by=group_cols,
    )
    return matched.groupBy(*group_cols).agg(count("*").alias("shared"))
