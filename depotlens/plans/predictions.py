"""Lightweight models that impute categories and predict late orders. Each job saves its model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, when

from depotlens.functions.dates import parse_day
from depotlens.operators.classifier import Classifier, Features, train
from depotlens.operators.joins import lookup
from depotlens.plans.deliveries import dated_orders
from depotlens.schema import FEED_DIMENSION
from depotlens.sources.feeds import Source, read_once, read_table
from depotlens.sources.stored import StoredTable, get_output_table
from depotlens.sources.workspace import resolve_output_folder

__all__ = [
    "label_new_items",
    "label_new_reviews",
    "predict_delay_category",
    "predict_late_orders",
    "predict_weight_category",
    "score_new_orders",
]

# Canonical labels for the two category columns.
DELAY_CATEGORIES = ("low delay", "medium delay", "high delay")
WEIGHT_CATEGORIES = ("low", "medium", "heavy")

LATENESS_CUTOFF = date(2026, 1, 1)
DELAY_CAP = 10
# Pseudo-count: shrink each effect towards 0 as if this many average orders were also observed.
_PRIOR_ORDERS = 2
# Scales the logistic function to approximate the normal CDF.
_LOGISTIC_SCALE = 1.7
# Delay features other than the supplier. Each has at most a few dozen distinct values.
_ORDER_FEATURES = {
    "season": "month(due_on)",
    "lead_band": "int(2 * log2(greatest(datediff(due_on, ordered_on), 1)))",
}


def predict_delay_category(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    word_buckets: int = 256,
    numbers: bool = False,
    dimension: int = FEED_DIMENSION,
) -> DataFrame:
    """Predict each review's delay category from its text and vector, with its own label held out.

    Words are hashed into ``word_buckets`` features, and training cost is quadratic in that count.
    Numeric tokens are included only if ``numbers`` is true.
    """
    examples = _read_review_examples(spark, source)
    model, held_out = train(
        examples, DELAY_CATEGORIES, Features(word_buckets, dimension, numbers)
    )
    model.save(get_output_table(spark, output, "delay_category_model"))
    return held_out.predict(examples).toDF(
        "review_id", "known_category", "predicted_category"
    )


def label_new_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label the ``new_reviews`` feed with the delay model in ``output``.

    If no model exists, ``predict_delay_category`` trains and saves one first.
    """
    output = resolve_output_folder(spark, output)
    model_table = get_output_table(spark, output, "delay_category_model")
    if not model_table.exists():
        predict_delay_category(spark, source, output)
    return classify_reviews(model_table, read_table(spark, source, "new_reviews"))


def classify_reviews(model_table: StoredTable, reviews: DataFrame) -> DataFrame:
    """Return one row per review with the delay category predicted by a saved model."""
    examples = reviews.selectExpr(
        "review_id AS id",
        "supplier_id",
        "review_text AS text",
        "supply_review_vector AS vector",
    )
    # Deduplicate after prediction to avoid shuffling the text and vector columns.
    predictions = Classifier.load(model_table).predict(examples).dropDuplicates(["id"])
    return predictions.toDF("review_id", "supplier_id", "predicted_category")


def predict_weight_category(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    word_buckets: int = 512,
    numbers: bool = False,
) -> DataFrame:
    """Predict each item's weight category from name, type and price, with its own label held out.

    See ``predict_delay_category`` for the options.
    """
    examples = _read_item_examples(spark, source)
    model, held_out = train(
        examples, WEIGHT_CATEGORIES, Features(word_buckets, numbers=numbers)
    )
    model.save(get_output_table(spark, output, "weight_category_model"))
    return held_out.predict(examples).toDF(
        "item_id", "known_category", "predicted_category"
    )


def label_new_items(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Label items with the model that ``predict_weight_category`` saved in ``output``."""
    model = Classifier.load(get_output_table(spark, output, "weight_category_model"))
    predictions = model.predict(_read_item_examples(spark, source))
    return predictions.toDF("item_id", "known_category", "predicted_category")


def predict_late_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = LATENESS_CUTOFF,
    delay_cap: int = DELAY_CAP,
) -> DataFrame:
    """Train on deliveries before the cutoff date and score orders placed on or after it.

    Expected delay is modelled as the sum of season, lead time and supplier effects, then converted
    to a probability using the residual standard deviation. Delays are clipped to +/- ``delay_cap``
    days so that a single outlier doesn't dominate a supplier's effect.
    ``was_late`` is the actual outcome, if known. It is not used to compute ``late_probability``.
    """
    model_table = get_output_table(spark, output, "late_order_model")
    orders = dated_orders(spark, source)
    _fit_lateness_model(orders, model_table, cutoff, delay_cap)
    recent_orders = orders.where(
        f"ordered_on >= DATE '{cutoff}' AND due_on IS NOT NULL"
    )
    return score_orders(model_table, recent_orders).selectExpr(
        "order_id", "supplier_id", "delay > 0 AS was_late", "late_probability"
    )


def score_new_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score the deduplicated ``new_orders`` feed with the lateness model in ``output``.

    If no model exists, one is trained and saved first, as in ``predict_late_orders``.
    """
    model_table = get_output_table(spark, output, "late_order_model")
    if not model_table.exists():
        _fit_lateness_model(
            dated_orders(spark, source), model_table, LATENESS_CUTOFF, DELAY_CAP
        )
    scored = score_orders(model_table, read_once(spark, source, "new_orders"))
    return scored.select("order_id", "supplier_id", "late_probability")


def score_orders(model_table: StoredTable, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` from a saved model; null unless order and due dates are valid."""
    supplier_stats = model_table.read()
    variance = supplier_stats.selectExpr(
        "try_divide(sum(scatter), sum(orders - 1))"
    ).first()[0]
    stddev = max(variance or 0.0, 1.0) ** 0.5
    date_columns = {
        "ordered_on": parse_day("order_date"),
        "due_on": parse_day("expected_delivery"),
    }
    order_features = _with_order_features(orders.withColumns(date_columns))
    # Continuity correction: delays are whole days, so the lateness threshold is 0.5 days.
    margin = _baseline_delay(model_table.properties()) + F.expr(
        "coalesce(effect, 0D) - 0.5"
    )
    probability = 1 / (1 + exp(margin * (-_LOGISTIC_SCALE / stddev)))
    probability = when(isnotnull("ordered_on") & isnotnull("due_on"), probability)
    scored = lookup(
        order_features, supplier_stats, "supplier_id", "left", spread_by="order_id"
    )
    return scored.select(*orders.columns, probability.alias("late_probability"))


def _with_order_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {name: F.expr(expr) for name, expr in _ORDER_FEATURES.items()}
    )


def _fit_lateness_model(
    orders: DataFrame, model_table: StoredTable, cutoff: date, delay_cap: int
) -> None:
    training_orders = (
        _with_order_features(orders)
        .where(f"ordered_on < DATE '{cutoff}' AND delivered_on < DATE '{cutoff}'")
        .where("due_on IS NOT NULL")
        .withColumn(
            "delay", F.expr(f"greatest(least(delay, {delay_cap:d}), -{delay_cap:d})")
        )
    )
    aggregates = F.sum("delay").alias("total"), count("*").alias("orders")
    delay_stats = (
        training_orders.groupBy(*_ORDER_FEATURES).agg(*aggregates).toArrow().to_pandas()
    )
    mean_delay = float(delay_stats.total.sum() / max(delay_stats.orders.sum(), 1))
    coefficients = {"mean": mean_delay}
    for feature in _ORDER_FEATURES:
        sums = delay_stats.groupby(feature).sum()
        effects = (sums.total - mean_delay * sums.orders) / (
            sums.orders + _PRIOR_ORDERS
        )
        coefficients[feature] = effects.to_dict()
    supplier_stats = (
        training_orders.withColumn(
            "surprise", col("delay") - _baseline_delay(coefficients)
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("orders"),
            F.expr(f"sum(surprise) / (count(*) + {_PRIOR_ORDERS}) AS effect"),
            F.expr("var_pop(surprise) * count(*) AS scatter"),
        )
    )
    model_table.replace(supplier_stats, properties=coefficients)


def _baseline_delay(coefficients: dict) -> Column:
    """Return the expected delay for an average supplier."""
    effects = (
        f"from_json('{json.dumps(coefficients[name])}', 'map<string,double>')[string({name})]"
        for name in _ORDER_FEATURES
    )
    return (
        F.expr(" + ".join(f"coalesce({effect}, 0D)" for effect in effects))
        + coefficients["mean"]
    )


def _read_review_examples(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "supplier_reviews").selectExpr(
        "review_id AS id",
        _normalize_label("transit_delay_category", DELAY_CATEGORIES),
        "review_text AS text",
        "supply_review_vector AS vector",
    )


def _read_item_examples(spark: SparkSession, source: Source) -> DataFrame:
    # Append the item type and log-scale price bucket to the name as two extra tokens.
    type_token = "'type' || crc32(lower(item_type))"
    price_token = "'price' || int(log2(1 + abs(unit_price)))"
    return read_table(spark, source, "supply_items").selectExpr(
        "item_id AS id",
        _normalize_label("weight_category", WEIGHT_CATEGORIES),
        f"concat_ws(' ', upper(item_name), {type_token}, {price_token}) AS text",
    )


def _normalize_label(column: str, valid_labels: Sequence[str]) -> str:
    normalized = f"lower(trim({column}))"
    return f"if({normalized} IN {tuple(valid_labels)}, {normalized}, NULL) AS label"
