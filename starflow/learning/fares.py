"""Predict a ticket's fare in USD, to impute or validate the seller's estimate."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from starflow.functions.text import literal
from starflow.learning.linear import fit_and_save
from starflow.operators.duplicates import drop_exact_duplicates
from starflow.operators.grouping import aggregate
from starflow.sources.scratch import materialize
from starflow.sources.table import resolve_output_folder, publish_table
from starflow.warehouse.store import open_star

log = logging.getLogger(__name__)

_ROUTE_ENDPOINTS = "origin_airport_key, destination_airport_key"
_LEAD_DAYS = "datediff(departure_date, booking_date)"

# All features are categorical. Routes are undirected, and lead times are bucketed on a log scale
# because fares change fastest just before departure.
FEATURES = {
    "airline": "airline_key",
    "route": f"least({_ROUTE_ENDPOINTS}) || '-' || greatest({_ROUTE_ENDPOINTS})",
    "aircraft": "aircraft_key",
    "cabin": "cabin_key",
    "channel": "channel_key",
    "month": "month(departure_date)",
    "weekday": "dayofweek(departure_date)",
    "lead_band": f"floor(2 * ln({_LEAD_DAYS} + 1))",
}

# L2 regularization strength, in rows. Shrinks rare routes toward the mean.
_PRIOR_ROWS = 0.5
_ITERATIONS = 40


def fare_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cutoff: date = date(2023, 10, 1),
    feature_slots: int | None = None,
) -> DataFrame:
    """Train on departures before ``cutoff`` and predict fares for those on or after it.

    Fare effects are multiplicative, so the model is linear in the log fare. The
    ``fare_model_quality`` table compares its error against a baseline that predicts the median.
    ``feature_slots`` is the number of hash buckets; by default it scales with the route network.
    """
    output = resolve_output_folder(spark, output, "fares")
    star = open_star(spark, location)
    facts = star.label(
        drop_exact_duplicates(star.facts(), "fact_key"), "departure_date"
    )
    facts = star.label(facts, "booking_date", how="left")
    examples = facts.selectExpr(
        "fact_key",
        "price_usd",
        f"departure_date < DATE '{cutoff}' AS is_past",
        *(
            f"coalesce(string({expr}), 'unknown') AS {name}"
            for name, expr in FEATURES.items()
        ),
    )
    labelled = examples.filter("is_past AND price_usd > 0")
    row_count, median = labelled.selectExpr(
        "count(*)", "percentile_approx(price_usd, 0.5)"
    ).first()
    if not row_count:
        log.warning("no fact with a price departs before %s; predicting 0", cutoff)
        return examples.filter("NOT is_past").selectExpr(
            "fact_key", "price_usd", "0D AS predicted_usd"
        )

    measures = ("avg(ln(price_usd)) AS label", "count(*) AS tickets")
    train_df = materialize(aggregate(labelled, FEATURES, *measures))
    regression = LinearRegression(
        weightCol="tickets",
        regParam=_PRIOR_ROWS / row_count,
        standardization=False,
        maxIter=_ITERATIONS,
        solver="l-bfgs",
    )
    model, model_path = fit_and_save(
        regression, train_df, FEATURES, output, feature_slots
    )
    predictions = model.transform(examples.filter("NOT is_past")).selectExpr(
        "fact_key", "price_usd", "exp(prediction) AS predicted_usd"
    )
    predictions = publish_table(predictions, output, "fare_predictions")
    metrics = predictions.filter("price_usd > 0").selectExpr(
        f"{literal(model_path)} AS model",
        "count(*) AS priced_facts",
        "avg(abs(price_usd - predicted_usd)) AS mean_absolute_error",
        f"avg(abs(price_usd - {median}D)) AS baseline_error",
    )
    publish_table(metrics, output, "fare_model_quality")
    return predictions
