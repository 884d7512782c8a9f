"""Segment passengers by flight frequency, fare, booking lead time and baggage count."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from starflow.model.star import PASSENGER
from starflow.operators.grouping import aggregate
from starflow.sources.scratch import materialize
from starflow.sources.table import resolve_output_folder, publish_table
from starflow.warehouse.store import open_star

FEATURES = {
    "log_tickets": "ln(count(*))",
    "avg_log_price": "avg(ln(price_usd))",
    "avg_lead_days": "avg(datediff(departure_date, booking_date))",
    "avg_bags": "avg(bags_total)",
}


def passenger_segments(
    spark: SparkSession, location: str, output: str | None = None, num_segments: int = 5
) -> DataFrame:
    """Cluster passengers by k-means on standardized features; segments are numbered from 1.

    Each segment's size and feature means are written to the ``segment_profiles`` table.
    """
    output = resolve_output_folder(spark, output, "segments")
    star = open_star(spark, location)
    facts = star.label(star.facts(), "booking_date", "departure_date").filter(
        "booking_date <= departure_date AND price_usd > 0 AND bags_total IS NOT NULL"
    )
    features = aggregate(
        facts,
        [PASSENGER.key],
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )
    passengers = materialize(
        features.join(star.read(PASSENGER.table), PASSENGER.key, "semi")
    )
    assignments = publish_table(
        _cluster(passengers, num_segments), output, "passenger_segments"
    )
    mean_exprs = (f"avg({name}) AS {name}" for name in FEATURES)
    profiles = aggregate(
        assignments, ["segment"], "count(*) AS passengers", *mean_exprs
    )
    publish_table(profiles, output, "segment_profiles")
    return assignments


def _cluster(passengers: DataFrame, num_segments: int) -> DataFrame:
    if passengers.isEmpty():
        return passengers.selectExpr("*", "1 AS segment")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_segments, maxIter=30, tol=0.01, seed=1),
    ]
    clustered = Pipeline(stages=stages).fit(passengers).transform(passengers)
    return clustered.selectExpr(*passengers.columns, "prediction + 1 AS segment")
