"""Predictive reports on the card history and the event log.

* Churn risk: a logistic regression (Spark ML, distributed training) over
  features read from the rolling history arrays.  The label of a snapshot
  is "no trip in the next 7 days", which is exactly "not weekly active in the
  snapshot 7 days later", so labels come from the history itself.
* Demand forecast: a seasonal profile per route, weekday and hour, averaged
  over the recent weeks of the log, projected onto the next week.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.arrays import RunningTotals
from farelake.functions.time import as_date, hour_of_day
from farelake.operators.marts import trips
from farelake.schemas import WEEK_DAYS
from farelake.session import written

CHURN_FEATURES = [
    "is_daily_active", "is_weekly_active", "is_monthly_active",
    "active_days_7d", "active_days_30d", "days_since_last_trip", "history_days",
    "amount_spent_7d", "amount_spent_30d", "trips_7d", "trips_30d",
    "median_first_travel_hour_30d", "median_last_travel_hour_30d",
]


@F.arrow_udf(T.StructType().add("week", T.LongType()).add("month", T.LongType()).add("idle", T.IntegerType()))
def activity_summary(activity: pa.Array) -> pa.Array:
    """Active days in the newest seven slots and in all, and idle slots before the newest active one (NULL if none)."""
    slots = RunningTotals(activity)
    week, month = (slots.between(slots.start, stop)[0] for stop in (np.minimum(slots.start + WEEK_DAYS, slots.stop), slots.stop))
    active = np.append(np.flatnonzero(slots.values > 0), len(slots.values))
    newest = active[np.searchsorted(active, slots.start)]
    return pa.StructArray.from_arrays(
        [pa.array(week), pa.array(month), pa.array((newest - slots.start).astype(np.int32), mask=newest >= slots.stop)], ["week", "month", "idle"])


def churn_features(history: DataFrame) -> DataFrame:
    """One feature row per (card, snapshot) of cumulative history rows."""
    act = F.col("activity_array")

    def bus_trips(suffix):
        return sum((F.coalesce(F.col(f"num_{bus}_bus_{suffix}"), F.lit(0)) for bus in ("internal", "normal", "ac")), F.lit(0).cast("long"))

    history = history.withColumn("activity", activity_summary(act))
    return history.where(F.col("user_id").isNotNull()).select(
        "user_id", "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("is_daily_active", "is_weekly_active", "is_monthly_active")],
        F.col("activity.week").cast("double").alias("active_days_7d"),
        F.col("activity.month").cast("double").alias("active_days_30d"),
        F.coalesce("activity.idle", F.size(act)).cast("double").alias("days_since_last_trip"),
        F.size(act).cast("double").alias("history_days"),
        F.coalesce(F.col("amount_spent_7d"), F.lit(0)).cast("double").alias("amount_spent_7d"),
        F.coalesce(F.col("amount_spent_30d"), F.lit(0)).cast("double").alias("amount_spent_30d"),
        bus_trips("7d").cast("double").alias("trips_7d"),
        bus_trips("30d").cast("double").alias("trips_30d"),
        F.coalesce(F.col("median_first_travel_hour_30d"), F.lit(0.0)).alias("median_first_travel_hour_30d"),
        F.coalesce(F.col("median_last_travel_hour_30d"), F.lit(0.0)).alias("median_last_travel_hour_30d"),
    )


def churn_labels(history: DataFrame, horizon_days: int = WEEK_DAYS) -> DataFrame:
    """Label 1 when the card takes no trip in the ``horizon_days`` after the snapshot.

    Read from the snapshot ``horizon_days`` later: its newest ``horizon_days``
    activity slots are exactly those days.
    """
    active_days = sum((F.coalesce(F.get("activity_array", F.lit(i)), F.lit(0)) for i in range(horizon_days)), F.lit(0).cast("long"))
    later = (history.where(F.col("user_id").isNotNull())
             .select("user_id",
                     F.date_sub("snapshot_date", horizon_days).alias("snapshot_date"),
                     F.when(active_days > 0, 0).otherwise(1).alias("label"))
             .groupBy("user_id", "snapshot_date").agg(F.min("label").alias("label")))
    return later


def fit_churn_model(history: DataFrame, train_until, horizon_days: int = WEEK_DAYS):
    """Fit the churn model on snapshots up to ``train_until`` whose outcome is known.

    Scaling and regression each read the training rows, so these are written once.
    """
    feats = churn_features(history).where(F.col("snapshot_date") <= as_date(train_until))
    data = written(feats.join(churn_labels(history, horizon_days), ["user_id", "snapshot_date"], "inner"), "churn-training")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(data)


def score_churn(model, history: DataFrame, snapshot_date) -> DataFrame:
    """Churn risk (probability of no trip in the next 7 days) of each card on a snapshot."""
    feats = churn_features(history).where(F.col("snapshot_date") == as_date(snapshot_date))
    scored = model.transform(feats)
    return scored.select(
        "user_id", "snapshot_date",
        vector_to_array("probability")[1].alias("churn_risk"),
        F.col("prediction").cast("int").alias("predicted_churn"),
        "days_since_last_trip", "active_days_30d")


def hourly_route_trips(events: DataFrame) -> DataFrame:
    """Trips per route and clock hour (only hours with trips)."""
    t = trips(events).where(F.col("fechahoraevento").isNotNull())
    return (t.groupBy("idrutaestacion", F.col("fecha_evento").alias("day"),
                      hour_of_day("fechahoraevento").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def forecast_route_demand(events: DataFrame, history_end, weeks: int | None = None) -> DataFrame:
    """Hourly trips per route for the 7 days after ``history_end``.

    The forecast for a weekday and hour is the mean of that weekday-hour over
    the whole log up to ``history_end``, each week weighing half as much as the
    one after it.  With ``weeks``, it is the plain mean over that many last
    weeks.  Hours without trips count as zero.  Routes are those with trips in
    that span.
    """
    end = dt.date.fromisoformat(str(history_end))
    hourly = hourly_route_trips(events).where(F.col("day") <= as_date(end))
    if weeks:
        hourly = hourly.where(F.col("day") >= as_date(end - dt.timedelta(days=7 * weeks - 1)))
        weight, total = F.lit(1.0), F.lit(float(weeks))
    else:
        age = F.floor(F.datediff(as_date(end), "day") / 7)
        first = hourly.agg(F.max(age)).first()[0] or 0
        weight, total = F.pow(F.lit(0.5), age), F.lit(2.0 - 0.5 ** first)
    profile = (hourly.groupBy("idrutaestacion", F.dayofweek("day").alias("dow"), "hour")
               .agg((F.sum(F.col("trips") * weight) / total).alias("forecast_trips")))
    routes = hourly.select("idrutaestacion").distinct()
    first = end + dt.timedelta(days=1)
    hours = F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("k")
    grid = routes.select("idrutaestacion", hours).select(
        "idrutaestacion",
        F.date_add(as_date(first), (F.col("k") / 24).cast("int")).alias("day"),
        (F.col("k") % 24).cast("int").alias("hour"))
    g = grid.withColumn("dow", F.dayofweek("day")).alias("g")
    p = profile.alias("p")
    # The route without a code is a route of its own: match NULL to NULL.
    on = (F.col("g.idrutaestacion").eqNullSafe(F.col("p.idrutaestacion"))
          & (F.col("g.dow") == F.col("p.dow")) & (F.col("g.hour") == F.col("p.hour")))
    out = g.join(p, on, "left")
    return out.select(
        F.col("g.idrutaestacion").alias("idrutaestacion"),
        F.make_timestamp_ntz(F.year("g.day"), F.month("g.day"), F.dayofmonth("g.day"),
                             F.col("g.hour"), F.lit(0), F.lit(0)).alias("forecast_hour"),
        F.col("g.day").alias("forecast_date"),
        F.col("g.hour").alias("hour_of_day"),
        F.coalesce(F.col("p.forecast_trips"), F.lit(0.0)).cast("double").alias("forecast_trips"))


def forecast_backtest(events: DataFrame, history_end, weeks: int = 3) -> DataFrame:
    """Score the forecast made at ``history_end`` against the 7 days that followed.

    Per route: forecast and actual trips over the week, and the mean absolute
    error per hour (hours without trips count as zero actual trips).
    """
    end = dt.date.fromisoformat(str(history_end))
    forecast = forecast_route_demand(events, end.isoformat(), weeks).alias("f")
    actual = (hourly_route_trips(events)
              .where(F.col("day").between(as_date(end + dt.timedelta(days=1)),
                                          as_date(end + dt.timedelta(days=7))))
              .alias("a"))
    on = (F.col("f.idrutaestacion").eqNullSafe(F.col("a.idrutaestacion"))
          & (F.col("f.forecast_date") == F.col("a.day")) & (F.col("f.hour_of_day") == F.col("a.hour")))
    joined = forecast.join(actual, on, "left").select(
        F.col("f.idrutaestacion").alias("idrutaestacion"), F.col("f.forecast_trips").alias("fc"),
        F.coalesce(F.col("a.trips"), F.lit(0)).cast("double").alias("ac"))
    return (joined.groupBy("idrutaestacion")
            .agg(F.sum("fc").alias("forecast_trips"), F.sum("ac").alias("actual_trips"),
                 F.avg(F.abs(F.col("fc") - F.col("ac"))).alias("mean_abs_error_per_hour")))
