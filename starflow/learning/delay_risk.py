"""Predict a ticket's delay probability from features known when the flight is scheduled."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from starflow.functions.text import literal
from starflow.learning.linear import fit_and_save
from starflow.model.feeds import FLIGHTS
from starflow.operators.grouping import aggregate, literal_rows
from starflow.sources.datasets import read_feed
from starflow.sources.scratch import materialize
from starflow.sources.table import resolve_output_folder, publish_table
from starflow.warehouse.tickets import clean

FEATURES = {
    "airline": "upper(airline_code)",
    "origin": "origin_airport",
    "weekday": "string(dayofweek(departure_datetime))",
    "time_of_day": "(hour(departure_datetime) - 12) / 6",
}

# L2 regularization strength, in rows. Shrinks rare airlines and airports toward the mean.
_PRIOR_ROWS = 8
_ITERATIONS = 25


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 10, 1),
    feature_slots: int | None = None,
) -> DataFrame:
    """Fit a logistic regression on flights before ``cutoff`` and score those on or after it.

    Holdout labels are used only for the ``delay_model_quality`` table. ``feature_slots`` is the
    number of hash buckets; by default it scales with the number of categories.
    """
    output = resolve_output_folder(spark, output, "delay-risk")
    fields = ["airline_code", "origin_airport", "departure_datetime", "status"]
    flights = clean(read_feed(spark, data_dir, FLIGHTS), fields)
    examples = materialize(
        flights.filter("departure_datetime IS NOT NULL").selectExpr(
            "row_pos",
            "upper(status) = 'DELAYED' AS is_delayed",
            f"date(departure_datetime) < DATE '{cutoff}' AS is_past",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    labelled = examples.filter("is_past AND is_delayed IS NOT NULL")
    # Laplace smoothing: add one featureless example per class so the fit is always well defined.
    smoothed = labelled.selectExpr(
        "double(is_delayed) AS label", *FEATURES
    ).unionByName(
        literal_rows(spark, "label", [["0D"], ["1D"]]), allowMissingColumns=True
    )
    train_df = materialize(
        aggregate(smoothed, [*FEATURES, "label"], "count(*) AS tickets")
    )
    regression = LogisticRegression(
        weightCol="tickets",
        regParam=_PRIOR_ROWS / train_df.selectExpr("sum(tickets)").first()[0],
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model, model_path = fit_and_save(
        regression, train_df, FEATURES, output, feature_slots
    )
    predictions = model.transform(examples.filter("NOT is_past")).select(
        "row_pos",
        "is_delayed",
        vector_to_array("probability")[1].alias("delay_probability"),
    )
    predictions = publish_table(predictions, output, "delay_scores")
    metrics = evaluate_delay_model(predictions).selectExpr(
        f"{literal(model_path)} AS model", "*"
    )
    publish_table(metrics, output, "delay_model_quality")
    return predictions


def evaluate_delay_model(predictions: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC from a histogram of 10,000 score bins."""
    bins = aggregate(
        predictions.filter("is_delayed IS NOT NULL"),
        ["round(delay_probability, 4) AS score"],
        "double(count_if(is_delayed)) AS delayed",
        "double(count_if(NOT is_delayed)) AS others",
        "sum(delay_probability) AS expected",
    )
    ranked = bins.selectExpr(
        "*", "sum(others) OVER (ORDER BY score) - others / 2 AS beaten"
    )
    return ranked.selectExpr(
        "bigint(sum(delayed + others)) AS labelled_rows",
        "try_divide(sum(delayed * beaten), sum(delayed) * sum(others)) AS area_under_roc",
        "sum(delayed) / sum(delayed + others) AS delayed_share",
        "sum(expected) / sum(delayed + others) AS mean_probability",
    )
