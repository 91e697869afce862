"""Forecasts of arrival delays, learned from the history that the delay service keeps.

A stop's forecast is its typical delay plus what the hour of day adds there.
Both are medians.  Stops and hours with few results lean towards what holds
for all stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import sinks
from tardy.plans.result_log import hour_of_day, past_results
from tardy.session import new_run_dir, staged
from tardy.tables import RESULT_LOG, table_path

# What holds for all stops counts as this many results of the stop, or of the stop at that hour.
STOP_WEIGHT = 3
HOUR_WEIGHT = 10


def day_of(time: Column) -> Column:
    """Days since 1970, in UTC."""
    return F.floor(F.unix_seconds(time) / 86400)


def final_results(log: DataFrame) -> DataFrame:
    """One result per stop and window: the one appended last, of these the greatest delay."""
    return (past_results(log, "ts").where("abs(avg_arrival_delay) < double('Infinity')")
            .groupBy("stopId", "window_start")
            .agg(F.max(F.struct("ts", "avg_arrival_delay"))["avg_arrival_delay"].alias("avg_arrival_delay")))


def leaning(value: Column | str, n: Column | str, towards: Column, weight: int) -> Column:
    """Mean of ``value``, seen ``n`` times, and ``towards``, counted ``weight`` times."""
    return (F.col(n) * F.col(value) + towards * weight) / (F.col(n) + weight)


def train_forecast(past: DataFrame) -> DataFrame:
    """The model: one row per stop, and one with NULL as ``stopId`` for stops without results.

    ``median_delay`` is the plain median, ``typical_delay`` the one that leans
    towards all stops, and ``by_hour`` has 24 numbers: what each hour of day
    (UTC) adds to the typical delay.
    """
    overall = past.agg(F.median("avg_arrival_delay")).first()[0]
    middle = F.lit(overall).cast("double")
    stops = staged(past.groupBy("stopId").agg(F.count("*").alias("n"), F.median("avg_arrival_delay").alias("median_delay"))
                   .withColumn("typical_delay", leaning("median_delay", "n", middle, STOP_WEIGHT)), "typical_delays")
    # Whole seconds keep the number of distinct values, and so the memory of a median, small.
    added = (past.join(stops.select("stopId", "typical_delay"), "stopId")
             .select("stopId", hour_of_day(F.col("window_start")).alias("hour"),
                     F.round(F.col("avg_arrival_delay") - F.col("typical_delay")).alias("added")))
    anywhere = dict(map(tuple, added.groupBy("hour").agg(F.median("added")).collect()))  # 24 rows at most
    general = F.array(*(F.lit(float(anywhere.get(hour, 0))) for hour in range(24)))
    hours = (added.groupBy("stopId", "hour").agg(F.count("*").alias("n"), F.median("added").alias("added"))
             .withColumn("added", leaning("added", "n", F.get(general, F.col("hour")), HOUR_WEIGHT))
             .groupBy("stopId").agg(F.map_from_entries(F.collect_list(F.struct("hour", "added"))).alias("known")))
    by_hour = F.transform(general, lambda usual, hour: F.coalesce(F.col("known")[hour], usual))
    model = stops.join(hours, "stopId").select("stopId", "median_delay", "typical_delay", by_hour.alias("by_hour"))
    other = past.sparkSession.range(1).select(F.lit(None).cast("string").alias("stopId"), middle.alias("median_delay"),
                                              middle.alias("typical_delay"), general.alias("by_hour"))
    return model.unionByName(other)


def apply_forecast(results: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_arrival_delay`` and ``median_delay`` to rows with ``stopId`` and ``window_start``.

    Both are NULL only if the model was trained on nothing.
    """
    other = model.where("stopId IS NULL").first()
    typical = F.coalesce("typical_delay", F.lit(other["typical_delay"]).cast("double"))
    by_hour = F.coalesce("by_hour", F.array(*map(F.lit, other["by_hour"])))
    return (results.join(model.where("stopId IS NOT NULL"), "stopId", "left")
            .select(*(results[c] for c in results.columns),
                    (typical + F.get(by_hour, hour_of_day(F.col("window_start")))).alias("forecast_arrival_delay"),
                    F.coalesce("median_delay", F.lit(other["median_delay"]).cast("double")).alias("median_delay")))


def run_forecast_job(log: DataFrame, out_dir: str) -> DataFrame:
    """Train on all days of the log but the last, and forecast the results of the last.

    Writes below ``out_dir``: ``model``, for later forecasts; ``forecasts``;
    and ``errors``, the mean absolute error of the forecasts beside that of
    each stop's median.  Returns the forecasts; none without an earlier day.
    """
    spark = log.sparkSession
    results = staged(final_results(log), "final_results")
    last = F.lit(results.agg(F.max(day_of(F.col("window_start")))).first()[0]).cast("long")
    day = day_of(F.col("window_start"))
    sinks.write_table(train_forecast(results.where(day < last)), f"{out_dir}/model")
    tested = apply_forecast(results.where(day == last), spark.read.parquet(f"{out_dir}/model"))
    sinks.write_table(tested.where("forecast_arrival_delay IS NOT NULL"), f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    sinks.write_table(forecasts.agg(
        F.count("*").alias("n_results"),
        F.avg(F.abs(F.col("avg_arrival_delay") - F.col("forecast_arrival_delay"))).alias("forecast_error"),
        F.avg(F.abs(F.col("avg_arrival_delay") - F.col("median_delay"))).alias("median_error")), f"{out_dir}/errors")
    return forecasts.select("stopId", "window_start", "avg_arrival_delay", "forecast_arrival_delay")


def delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast arrival delays of the last day in the result log, learned from the days before."""
    return run_forecast_job(spark.read.parquet(table_path(tables_dir, RESULT_LOG)), new_run_dir(spark, "delay_forecast"))
