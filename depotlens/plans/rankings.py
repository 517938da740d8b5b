"""Top-k rankings of suppliers, warehouses and items by distance to weight and delay concepts.

Items, reviews and warehouses share only the supplier join key, so a row-level join would fan out.
Each table is instead pre-aggregated to one row per supplier. Means and standard deviations are
unaffected, because the join would duplicate all of a supplier's rows the same number of times.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, isnotnull, struct, when

from depotlens.embedding.encoders import WORD_HASH, Encoder
from depotlens.embedding.sentence_model import ModelRegistry
from depotlens.functions.aggregates import population_stddev, mean_rating
from depotlens.functions.ordering import ascending, score_key
from depotlens.operators.grouping import concat_sorted_by_group
from depotlens.operators.joins import lookup, union_all
from depotlens.operators.ranking import rank_all, top_k, top_k_per_group
from depotlens.plans import inventory
from depotlens.plans.concepts import (
    FAST,
    HEAVY,
    LIGHT,
    LOW_DELAY,
    MEDIUM,
    items_with_weight_distance,
    reviews_with_delay_distance,
)
from depotlens.plans.ingestion import embed_categories
from depotlens.schema import CATEGORY_COLUMNS
from depotlens.session import run_concurrently
from depotlens.sources.feeds import Source, fingerprint_inputs, read_table
from depotlens.sources.stored import get_output_table
from depotlens.sources.workspace import resolve_output_folder

__all__ = [
    "expedite_heavy_items",
    "expedite_items_per_warehouse",
    "heavy_fast_suppliers",
    "heavy_fast_warehouses",
    "heavy_item_suppliers",
    "light_item_suppliers",
    "qualified_suppliers",
    "rank_with_sentence_model",
    "reliable_supplier_profiles",
    "reliable_suppliers",
    "run_supplier_rankings",
    "steady_medium_weight_suppliers",
    "steady_suppliers",
    "supplier_delay_consistency",
]

# A supplier is reliable if its mean stock is > STOCK_ABOVE and its mean rating is >= MIN_RATING.
STOCK_ABOVE = 100.0
MIN_RATING = 4.0


def is_reliable(
    stock_above: float = STOCK_ABOVE, min_rating: float = MIN_RATING
) -> Column:
    return (col("avg_stock") > stock_above) & (col("avg_rating") >= min_rating)


def qualified_suppliers(
    spark: SparkSession,
    source: Source,
    stock_above: float = STOCK_ABOVE,
    min_rating: float = MIN_RATING,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return suppliers meeting the stock and rating thresholds, with mean "low delay" distance."""
    stock_stats = _aggregate_by_supplier(
        read_table(spark, source, "supply_items"), avg_stock=avg("quantity_in_stock")
    )
    review_stats = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder),
        avg_rating=mean_rating(),
        avg_delay_dist=avg("delay_dist"),
    )
    return stock_stats.join(review_stats, "supplier_id").filter(
        is_reliable(stock_above, min_rating)
    )


def reliable_suppliers(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    stock_above: float = STOCK_ABOVE,
    min_rating: float = MIN_RATING,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return the ``k`` qualified suppliers whose reviews are closest to "low delay"."""
    qualified = qualified_suppliers(spark, source, stock_above, min_rating, encoder)
    return top_k(qualified, ascending(score_key("avg_delay_dist"), "supplier_id"), k)


def reliable_supplier_profiles(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    stock_above: float = STOCK_ABOVE,
    min_rating: float = MIN_RATING,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return the name, contact and sorted item names of the ``k`` most reliable suppliers."""
    qualified = qualified_suppliers(spark, source, stock_above, min_rating, encoder)
    order = [
        "avg_delay_dist",
        "supplier_name",
        "contact_name",
        "avg_stock",
        "avg_rating",
    ]
    return _build_supplier_profiles(spark, source, qualified, order, k)


def heavy_item_suppliers(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the ``k`` suppliers closest to "heavy items". Null supplier IDs form one group."""
    return _top_suppliers_by_item_distance(
        items_with_weight_distance(spark, source, HEAVY, encoder), "avg_heavy_dist", k
    )


def light_item_suppliers(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the ``k`` suppliers closest to "light items". Null supplier IDs form one group."""
    return _top_suppliers_by_item_distance(
        items_with_weight_distance(spark, source, LIGHT, encoder), "avg_light_dist", k
    )


def heavy_fast_suppliers(
    spark: SparkSession, source: Source, k: int = 10, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the top ``k`` supplier profiles by distance to "heavy items", then to "low delay"."""
    order = ["avg_heavy_dist", "avg_delay_dist", "supplier_name", "contact_name"]
    return _build_supplier_profiles(
        spark,
        source,
        _compute_weight_and_delay_scores(spark, source, encoder),
        order,
        k,
    )


def supplier_delay_consistency(
    spark: SparkSession, source: Source, k: int = 10, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the top ``k`` suppliers by delay consistency across weight categories, then delay.

    Reviews apply to suppliers rather than items, so all of a supplier's categories have the same
    mean delay. The range and standard deviation are therefore 0, and mean delay determines the
    order. For actual per-category differences, see ``deliveries.delivery_consistency_by_weight``.
    """
    items = read_table(spark, source, "supply_items")
    delay_scores = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder),
        overall_avg_delay=avg("delay_dist"),
    )
    order = ascending(score_key("overall_avg_delay"), "supplier_id")
    top_suppliers = top_k(
        _join_supplier_names(spark, source, _semi_join_suppliers(delay_scores, items)),
        order,
        k,
    )
    with_item_names = _aggregate_item_names(
        items, top_suppliers, ["supplier_id", "supplier_name", "overall_avg_delay"]
    )
    delay_spread = when(isnotnull("overall_avg_delay"), 0.0)
    return top_k(with_item_names, order, k).select(
        "supplier_id",
        "supplier_name",
        "item_names",
        delay_spread.alias("delay_range"),
        delay_spread.alias("delay_stddev"),
        "overall_avg_delay",
    )


def steady_suppliers(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the ``k`` suppliers with items and a warehouse whose delay scores vary least."""
    items = read_table(spark, source, "supply_items")
    candidates = _semi_join_suppliers(
        _compute_delay_consistency(spark, source, encoder), items
    )
    return top_k(
        candidates, ascending(score_key("delay_stddev"), "supplier_id"), k
    ).select("supplier_id", "supplier_name", "avg_delay", "delay_stddev")


def steady_medium_weight_suppliers(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """Return the top suppliers with a warehouse by "medium items" distance, then delay stddev."""
    weight_scores = _aggregate_by_supplier(
        items_with_weight_distance(spark, source, MEDIUM, encoder),
        avg_medium_score=avg("weight_dist"),
    )
    candidates = _compute_delay_consistency(spark, source, encoder).join(
        weight_scores, "supplier_id"
    )
    order = ascending(
        score_key("avg_medium_score"), score_key("delay_stddev"), "supplier_id"
    )
    return top_k(candidates, order, k).select(
        "supplier_id", "supplier_name", "avg_medium_score", "avg_delay", "delay_stddev"
    )


def heavy_fast_warehouses(
    spark: SparkSession, source: Source, k: int = 5, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """The warehouses whose supplier is closest to "heavy items", and then to "fast delivery"."""
    weight_scores = _aggregate_by_supplier(
        items_with_weight_distance(spark, source, HEAVY, encoder),
        avg_heavy_score=avg("weight_dist"),
    )
    speed_scores = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, FAST, encoder),
        avg_fast_score=avg("delay_dist"),
    )
    warehouses = _limit_warehouses_per_supplier(
        read_table(spark, source, "warehouses"), k
    )
    scored = weight_scores.join(speed_scores, "supplier_id").join(
        warehouses, "supplier_id"
    )
    order = ascending(
        score_key("avg_heavy_score"), score_key("avg_fast_score"), "warehouse_id"
    )
    return top_k(scored, order, k).select(
        "warehouse_id", "avg_heavy_score", "avg_fast_score"
    )


def expedite_heavy_items(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    warehouse_id: int | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Return the top ``k`` (item, warehouse, review) rows, heaviest first, then by lowest delay.

    Reviews with equal scores produce duplicate rows. The full join on supplier is never computed:
    only the top ``k`` items can appear in the result, each with its supplier's top ``k`` reviews
    and first ``k`` warehouses.
    """
    warehouses = read_table(spark, source, "warehouses")
    if warehouse_id is not None:
        warehouses = warehouses.filter(f"warehouse_id = {warehouse_id:d}")
    warehouses = _limit_warehouses_per_supplier(warehouses, k)
    reviews = reviews_with_delay_distance(spark, source, LOW_DELAY, encoder).select(
        "supplier_id", "delay_dist"
    )
    reviews = top_k_per_group(reviews, ["supplier_id"], ascending("delay_dist"), k)

    order = ascending(score_key("weight_dist"), score_key("delay_dist"), "item_id")
    min_delays = _semi_join_suppliers(
        _aggregate_by_supplier(reviews, delay_dist=F.min("delay_dist")), warehouses
    )
    items = items_with_weight_distance(spark, source, HEAVY, encoder)
    items = top_k(
        lookup(items, min_delays, "supplier_id", spread_by="item_id"), order, k
    )
    item_review_pairs = top_k(
        reviews.join(items.drop("delay_dist"), "supplier_id"), order, k
    )
    candidates = warehouses.join(item_review_pairs, "supplier_id")
    return top_k(candidates, [*order, asc("warehouse_id")], k).selectExpr(
        "item_id",
        "item_name",
        "warehouse_id",
        "weight_dist heavy_score",
        "delay_dist delay_score",
    )


def expedite_items_per_warehouse(
    spark: SparkSession, source: Source, k: int = 10, encoder: Encoder = WORD_HASH
) -> DataFrame:
    """For each warehouse, return its supplier's ``k`` heaviest items and lowest delay score."""
    items = items_with_weight_distance(spark, source, HEAVY, encoder).selectExpr(
        "supplier_id", "item_id", "item_name", "weight_dist AS heavy_score"
    )
    heaviest_first = ascending(score_key("heavy_score"), "item_id")
    min_delays = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder),
        delay_score=F.min("delay_dist"),
    )
    top_items = top_k_per_group(items, ["supplier_id"], heaviest_first, k, "item_rank")
    warehouses = read_table(spark, source, "warehouses")
    return lookup(
        warehouses,
        top_items.join(min_delays, "supplier_id"),
        "supplier_id",
        spread_by="warehouse_id",
    ).select(
        "warehouse_id",
        "item_rank",
        "item_id",
        "item_name",
        "heavy_score",
        "delay_score",
    )


def run_supplier_rankings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encoder: Encoder = WORD_HASH,
) -> DataFrame:
    """Store items and reviews with their category vectors, then write the twelve rankings.

    Each report is a table under ``<output>/reports``. A rerun writes only reports that are missing
    or whose input or encoder has changed. Returns the row count of each report.
    """
    output = resolve_output_folder(spark, output)
    embedded_tables = _with_category_vectors(spark, source, output, encoder)
    # Re-encoding the few distinct category values is much cheaper than reading a vector per row.
    tables = {
        name: df.drop(CATEGORY_COLUMNS[name][1]) for name, df in embedded_tables.items()
    }
    tables |= {
        name: read_table(spark, source, name) for name in ("suppliers", "warehouses")
    }
    versions = [
        get_output_table(spark, output, name).version() for name in embedded_tables
    ]
    fingerprint = fingerprint_inputs(
        spark, source, ["suppliers", "warehouses"], *versions
    )
    reports = get_standard_reports(encoder)

    def write_report(name: str) -> DataFrame:
        table = get_output_table(spark, output, f"reports/{name}")
        report = table.refresh(fingerprint, partial(reports[name], spark, tables))
        return report.selectExpr(f"'{name}' AS report_name", "count(*) AS row_count")

    return union_all(run_concurrently(spark, write_report, reports))


def rank_with_sentence_model(
    spark: SparkSession,
    source: Source,
    model_location: str,
    output: str | None = None,
    model_name: str = "sentences",
) -> DataFrame:
    """Rank suppliers by distance to "heavy items", then "low delay", using an ONNX sentence model.

    Registers the model at ``model_location``, stores items and reviews with its category vectors,
    and ranks from those tables. Only suppliers with at least one item and one review are included.
    """
    output = resolve_output_folder(spark, output)
    encoder = ModelRegistry(spark, f"{output}/registry").register(
        model_name, model_location
    )
    embedded_tables = _with_category_vectors(spark, source, output, encoder)
    suppliers = read_table(spark, source, "suppliers").select("supplier_id")
    scores = _compute_weight_and_delay_scores(spark, embedded_tables, encoder).join(
        suppliers, "supplier_id"
    )
    order = ascending(
        score_key("avg_heavy_dist"), score_key("avg_delay_dist"), "supplier_id"
    )
    return rank_all(scores, order, "supplier_rank")


def get_standard_reports(
    encoder: Encoder,
) -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the report functions used by ``run_supplier_rankings``, slowest first."""
    concept_reports = (
        reliable_supplier_profiles,
        heavy_fast_suppliers,
        supplier_delay_consistency,
        expedite_heavy_items,
        heavy_fast_warehouses,
        steady_suppliers,
        reliable_suppliers,
        heavy_item_suppliers,
        light_item_suppliers,
    )
    stock_reports = (
        inventory.warehouse_stock_totals,
        inventory.lowest_stock_items,
        inventory.highest_stock_items,
    )
    reports = {
        report.__name__: partial(report, encoder=encoder) for report in concept_reports
    }
    return reports | {report.__name__: report for report in stock_reports}


def _with_category_vectors(
    spark: SparkSession, source: Source, output: str, encoder: Encoder
) -> dict[str, DataFrame]:
    embed_table = partial(
        embed_categories, spark, source, output=output, encoder=encoder
    )
    return dict(
        zip(CATEGORY_COLUMNS, run_concurrently(spark, embed_table, CATEGORY_COLUMNS))
    )


def _compute_weight_and_delay_scores(
    spark: SparkSession, source: Source, encoder: Encoder
) -> DataFrame:
    weight_scores = _aggregate_by_supplier(
        items_with_weight_distance(spark, source, HEAVY, encoder),
        avg_heavy_dist=avg("weight_dist"),
    )
    delay_scores = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder),
        avg_delay_dist=avg("delay_dist"),
    )
    return weight_scores.join(delay_scores, "supplier_id")


def _aggregate_by_supplier(rows: DataFrame, **aggregations: Column) -> DataFrame:
    return rows.groupBy("supplier_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _semi_join_suppliers(suppliers: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the suppliers that occur in ``rows``."""
    return suppliers.join(rows.select("supplier_id").distinct(), "supplier_id")


def _join_supplier_names(
    spark: SparkSession, source: Source, scores: DataFrame
) -> DataFrame:
    columns = ("supplier_id", "supplier_name", "contact_name")
    return (
        read_table(spark, source, "suppliers")
        .select(*columns)
        .join(scores, "supplier_id")
    )


def _limit_warehouses_per_supplier(warehouses: DataFrame, k: int) -> DataFrame:
    """Keep each supplier's first ``k`` warehouses. Scores tie, so no others reach the top ``k``."""
    supplier_warehouses = warehouses.select("supplier_id", "warehouse_id")
    return top_k_per_group(
        supplier_warehouses, ["supplier_id"], ascending("warehouse_id"), k
    )


def _top_suppliers_by_item_distance(items: DataFrame, score: str, k: int) -> DataFrame:
    item_stats = _aggregate_by_supplier(
        items, item_count=count("*"), **{score: avg("weight_dist")}
    )
    return top_k(item_stats, ascending(score_key(score), "supplier_id"), k)


def _compute_delay_consistency(
    spark: SparkSession, source: Source, encoder: Encoder
) -> DataFrame:
    delay_stats = _aggregate_by_supplier(
        reviews_with_delay_distance(spark, source, LOW_DELAY, encoder),
        avg_delay=avg("delay_dist"),
        delay_stddev=population_stddev("delay_dist"),
    )
    return _join_supplier_names(
        spark,
        source,
        _semi_join_suppliers(delay_stats, read_table(spark, source, "warehouses")),
    )


def _build_supplier_profiles(
    spark: SparkSession, source: Source, scores: DataFrame, order: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` profiles with item names, merging IDs with the same names and scores."""
    score_columns = scores.columns[1:]
    sort_keys = [
        score_key(column) if column in score_columns else col(column)
        for column in order
    ]
    profile_key = struct(*(key.alias(column) for key, column in zip(sort_keys, order)))
    # Read twice, reusing one shuffle: to rank the profiles and to look up their supplier IDs.
    suppliers = _join_supplier_names(spark, source, scores).withColumn(
        "firm", profile_key
    )
    profiles = suppliers.groupBy("firm", "supplier_name", "contact_name").agg(
        *(F.min(column).alias(column) for column in score_columns)
    )
    top_profiles = top_k(profiles, ascending(*sort_keys), k)
    top_suppliers = suppliers.select("firm", "supplier_id").join(top_profiles, "firm")
    items = read_table(spark, source, "supply_items")
    return top_k(
        _aggregate_item_names(items, top_suppliers, top_profiles.columns[1:]),
        ascending(*sort_keys),
        k,
    )


def _aggregate_item_names(
    items: DataFrame, top_suppliers: DataFrame, columns: list[str]
) -> DataFrame:
    """Build ``item_names`` for the small ``top_suppliers`` table, grouped by its ``columns``."""
    item_names = items.select("item_id", "supplier_id", "item_name")
    supplier_items = lookup(
        item_names, top_suppliers, "supplier_id", spread_by="item_id", measure=True
    )
    return concat_sorted_by_group(supplier_items, columns, "item_name").selectExpr(
        *columns, "listed AS item_names"
    )
