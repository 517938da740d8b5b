"""Evaluate the models on held-out data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, expr

from depotlens.plans import deliveries, predictions
from depotlens.sources.feeds import read_table
from tests.feeds import make_rows, write_feeds


def label_later_reviews(spark, source, output):
    reviews_df = source["supplier_reviews"]
    labels_df = reviews_df.selectExpr(
        "review_id", "transit_delay_category AS known_category"
    )
    labels_df = labels_df.where(
        col("known_category").isin(*predictions.DELAY_CATEGORIES)
    )
    predictions_df = predictions.label_new_reviews(
        spark, {"new_reviews": reviews_df}, output
    )
    return predictions_df.join(labels_df, "review_id")


CLASSIFIERS = {
    "supplier_reviews": (predictions.predict_delay_category, label_later_reviews),
    "supply_items": (predictions.predict_weight_category, predictions.label_new_items),
}


def accuracy(predictions_df) -> float:
    labelled_pdf = predictions_df.toPandas().dropna()
    return (labelled_pdf.known_category == labelled_pdf.predicted_category).mean()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_accuracy_on_held_out_and_new_rows(
    spark, medium_feeds, tmp_path, name
):
    train, predict = CLASSIFIERS[name]
    df = read_table(spark, medium_feeds, name)
    is_train = col(df.columns[0]) <= 1800
    assert accuracy(train(spark, {name: df.where(is_train)}, str(tmp_path))) >= 0.83
    assert accuracy(predict(spark, {name: df.where(~is_train)}, str(tmp_path))) >= 0.83


def test_classifier_has_no_label_leakage(spark):
    """Each item has a unique token and a random label, so only label leakage can beat chance."""
    items_df = spark.range(300).selectExpr(
        "id AS item_id",
        "'part' || id AS item_name",
        "string(NULL) AS item_type",
        "decimal(NULL) AS unit_price",
        "array('low', 'medium', 'heavy')[pmod(hash(id), 3)] AS weight_category",
    )
    assert (
        accuracy(predictions.predict_weight_category(spark, {"supply_items": items_df}))
        < 0.45
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_every_edge_case_row_gets_a_valid_category(strained, odd_feeds, name):
    labelled = CLASSIFIERS[name][0](strained, odd_feeds).collect()
    valid_categories = {*predictions.DELAY_CATEGORIES, *predictions.WEIGHT_CATEGORIES}
    keys = [row[0] for row in read_table(strained, odd_feeds, name).collect()]
    assert sorted(row[0] for row in labelled) == sorted(keys)
    assert {row.predicted_category for row in labelled} <= valid_categories
    assert {row.known_category for row in labelled} - valid_categories == {None}


def test_late_orders_score_higher_without_label_leakage(spark, medium_feeds):
    scored_pdf = (
        predictions.predict_late_orders(spark, medium_feeds)
        .toPandas()
        .set_index("order_id")
    )
    labelled_pdf = scored_pdf.dropna(subset="was_late")
    is_late = labelled_pdf.was_late.astype(bool)
    late_ranks = labelled_pdf.late_probability.rank()[is_late]
    assert (late_ranks.mean() - (is_late.sum() + 1) / 2) / (~is_late).sum() >= 0.78
    assert labelled_pdf.late_probability.mean() == pytest.approx(
        is_late.mean(), abs=0.05
    )

    orders_df = read_table(spark, medium_feeds, "purchase_orders")
    masked_delivery = expr(
        "if(try_cast(order_date AS date) >= '2026-01-01', NULL, actual_delivery)"
    )
    masked_source = {
        "purchase_orders": orders_df.withColumn("actual_delivery", masked_delivery)
    }
    rescored_pdf = (
        predictions.predict_late_orders(spark, masked_source)
        .toPandas()
        .set_index("order_id")
    )
    assert rescored_pdf.was_late.isna().all()
    assert rescored_pdf.late_probability.to_dict() == pytest.approx(
        scored_pdf.late_probability.to_dict()
    )


@pytest.mark.parametrize("history", ["true", "order_date >= '2026'"])
def test_every_new_order_gets_a_probability_even_without_history(
    strained, odd_feeds, history
):
    orders_df = read_table(strained, odd_feeds, "purchase_orders").where(history)
    scored = predictions.predict_late_orders(
        strained, {"purchase_orders": orders_df}
    ).collect()
    assert len({row.order_id for row in scored}) == len(scored) > 20
    assert all(0 <= row.late_probability <= 1 for row in scored)


def test_new_order_scores_correlate_with_supplier_late_rate(
    spark, medium_feeds, tmp_path
):
    scored_pdf = (
        predictions.score_new_orders(spark, medium_feeds, str(tmp_path))
        .toPandas()
        .dropna()
    )
    history_df = deliveries.dated_orders(spark, medium_feeds).where(
        "ordered_on < '2026-01-01' AND delivered_on < '2026-01-01' AND delay IS NOT NULL"
    )
    late_rates_df = history_df.groupBy("supplier_id").agg(
        expr("avg(int(delay > 0)) late"), count("*")
    )
    joined_pdf = scored_pdf.merge(late_rates_df.where("`count(1)` >= 10").toPandas())
    assert joined_pdf.late_probability.corr(joined_pdf.late) >= 0.7

    orders = [
        (1, "2027-01-01", "2027-01-09", None),
        (2, "2027-01-01", "2027-01-09", -5),
    ]
    orders += [orders[0], (3, "2027-1-1", "2027-01-09", 1), (4, "2027-01-01", None, 1)]
    columns = "order_id order_date expected_delivery supplier_id"
    next_batch = write_feeds(tmp_path / "later", new_orders=make_rows(columns, *orders))
    rows = sorted(
        predictions.score_new_orders(spark, next_batch, str(tmp_path)).collect()
    )
    first, second, *undated = (row.late_probability for row in rows)
    assert 0 < first == second < 1 and undated == [None, None]


def test_every_new_edge_case_review_gets_one_label(strained, odd_feeds):
    labelled = predictions.label_new_reviews(strained, odd_feeds).collect()
    assert len({row.review_id for row in labelled}) == len(labelled) == 40
    assert {row.predicted_category for row in labelled} <= set(
        predictions.DELAY_CATEGORIES
    )
