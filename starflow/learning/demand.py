"""Forecast daily ticket demand per airline.

Demand is modelled as weekly network volume times airline share times day-of-week share. The shares
change slowly and are estimated over many weeks, which stabilizes forecasts for small airlines.
Volume is exponentially smoothed over recent weeks and seasonally adjusted using the same weeks of
the previous year.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starflow.operators.grouping import aggregate
from starflow.sources.scratch import materialize
from starflow.sources.table import resolve_output_folder, publish_table
from starflow.warehouse.store import open_star

HORIZON_WEEKS = 4

# Exponential decay factors: each week's weight relative to the following week.
_VOLUME_DECAY = 0.7
_SHARE_DECAY = 0.98

# Weekly ticket pseudocount added to both sides of the seasonal ratio to shrink it toward 1.
_SEASON_PRIOR_TICKETS = 20
_YEAR_WEEKS = 52


def daily_demand_forecast(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start: date = date(2023, 12, 4),
) -> DataFrame:
    """Forecast 28 days from ``start`` using earlier departures; return forecasts with actuals.

    Fitted parameters are written to the ``demand_model`` table. ``demand_model_quality`` compares
    the RMSE against a seasonal naive baseline that repeats each airline's last week.
    """
    output = resolve_output_folder(spark, output, "demand")
    star = open_star(spark, location)
    counts = star.summarize(
        star.facts(), ["airline_code", "departure_date"], "count(*) AS tickets"
    )
    day_offset = f"datediff(departure_date, DATE '{start}') AS day"
    daily_counts = materialize(
        aggregate(counts, ["airline_key", day_offset], "sum(tickets) AS tickets")
    )
    model = publish_table(_fit(daily_counts.filter("day < 0")), output, "demand_model")

    horizon_days = f"explode(sequence(weekday, {7 * HORIZON_WEEKS - 1}, 7)) AS day"
    baseline = daily_counts.selectExpr(
        "airline_key", "day + 7 AS weekday", "tickets AS last_week"
    )
    evaluation_df = (
        model.selectExpr("*", horizon_days)
        .join(daily_counts, ["airline_key", "day"], "left")
        .join(baseline, ["airline_key", "weekday"], "left")
        .fillna(0, ["tickets", "last_week"])
    )
    metrics = evaluation_df.selectExpr(
        "sqrt(avg(pow(tickets - forecast_tickets, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(tickets - last_week, 2))) AS baseline_error",
    )
    publish_table(metrics, output, "demand_model_quality")
    return evaluation_df.selectExpr(
        "airline_key",
        f"DATE '{start}' + day AS calendar_date",
        "tickets AS actual_tickets",
        "forecast_tickets",
    )


def _fit(history: DataFrame) -> DataFrame:
    """Estimate tickets per airline and weekday. ``day`` is the offset from the forecast start."""
    train_df = history.selectExpr(
        "*", "pmod(day, 7) AS weekday", "(-day - 1) DIV 7 AS weeks_ago"
    )
    # Clamp the decay so that weights do not vanish when only very old weeks are available.
    weight = f"tickets * greatest(pow({_SHARE_DECAY}, weeks_ago), 1e-9)"
    share_exprs = ", ".join(
        f"sum(if(weekday = {n}, {weight}, 0)) / sum({weight})" for n in range(7)
    )
    volume, *weekday_shares = train_df.selectExpr(
        f"array({_weekly_volume()}, {share_exprs})"
    ).first()[0]
    daily_volumes = ", ".join(
        f"{(volume or 0) * (share or 0)}D" for share in weekday_shares
    )
    return (
        aggregate(train_df, ["airline_key"], f"sum({weight}) AS weight")
        .selectExpr("airline_key", "weight / sum(weight) OVER () AS airline_share")
        .selectExpr(
            "*", f"posexplode(array({daily_volumes})) AS (weekday, network_tickets)"
        )
        .selectExpr("*", "airline_share * network_tickets AS forecast_tickets")
    )


def _weekly_volume() -> str:
    """Build an aggregate expression for expected weekly tickets across all airlines."""

    def smooth_volume(weeks_ago: int) -> str:
        weight = (
            f"(1 - {_VOLUME_DECAY}) * pow({_VOLUME_DECAY}, weeks_ago - {weeks_ago})"
        )
        total_weight = f"1 - pow({_VOLUME_DECAY}, max(weeks_ago) + 1 - {weeks_ago})"
        return f"sum(if(weeks_ago >= {weeks_ago}, tickets * {weight}, 0)) / ({total_weight})"

    same_weeks = (
        f"weeks_ago BETWEEN {_YEAR_WEEKS - HORIZON_WEEKS} AND {_YEAR_WEEKS - 1}"
    )
    actual = (
        f"sum(if({same_weeks}, tickets, 0)) / {HORIZON_WEEKS} + {_SEASON_PRIOR_TICKETS}"
    )
    expected = f"{smooth_volume(_YEAR_WEEKS)} + {_SEASON_PRIOR_TICKETS}"
    has_last_year = f"max(weeks_ago) >= {_YEAR_WEEKS + HORIZON_WEEKS}"
    return f"{smooth_volume(0)} * if({has_last_year}, ({actual}) / ({expected}), 1)"
