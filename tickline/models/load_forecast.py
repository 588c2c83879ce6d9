"""Seven-day forecast of each station's daily load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import div
from tickline.operators.feed import deduplicate_feed_events
from tickline.sources.files import join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import report
from tickline.sources.workspace import materialize

FORECAST_DAYS = 7


def forecast_last_week(
    feed: DataFrame, folder: str, clock: Clock = PLANT_CLOCK
) -> DataFrame:
    """Forecast the feed's last seven days from the prior history since day 0, and return forecast and actual counts.

    The forecast is the station's mean for the same weekday, counting days without events as 0. Its mean absolute error
    is reported alongside a baseline, the station's daily mean, which is also the fallback for weekdays with no history.
    """
    day, count = F.col("day_index"), F.col("n_events")
    daily_counts = materialize(
        deduplicate_feed_events(feed, "line", "station", "tick")
        .groupBy("line", "station", clock.day_index(F.col("tick")).alias("day_index"))
        .agg(F.count("*").alias("n_events"))
    )
    (last_day,) = daily_counts.agg(F.max(day)).first()
    history_days = F.lit((last_day or 0) - FORECAST_DAYS + 1).cast("long")

    weekday_totals = F.array(
        *(
            F.sum(F.when(day % FORECAST_DAYS == weekday, count).otherwise(0))
            for weekday in range(FORECAST_DAYS)
        )
    )
    same_weekday_mean = F.try_divide(
        F.col("by_weekday")[day % FORECAST_DAYS], div(day, FORECAST_DAYS)
    )
    forecast_df = (
        daily_counts.filter((day >= 0) & (day < history_days))
        .groupBy("line", "station")
        .agg(
            weekday_totals.alias("by_weekday"),
            F.try_divide(F.sum(count), history_days).alias("baseline"),
        )
        .withColumn(
            "day_index",
            F.explode(F.sequence(history_days, history_days + FORECAST_DAYS - 1)),
        )
        .join(daily_counts, ["line", "station", "day_index"], "left")
        .fillna(0, ["n_events"])
        .select(
            "line",
            "station",
            day,
            count,
            F.coalesce(same_weekday_mean, "baseline").alias("forecast"),
            "baseline",
        )
    )
    forecasts = PARQUET.write(forecast_df, join(folder, "forecasts"))
    mae, baseline_mae = (
        F.avg(F.abs(F.col(name) - count)) for name in ("forecast", "baseline")
    )
    metrics = forecasts.agg(mae.alias("mae"), baseline_mae.alias("baseline_mae"))
    report(feed.sparkSession, folder, "forecast_error", metrics.first().asDict())
    return forecasts.drop("baseline")
