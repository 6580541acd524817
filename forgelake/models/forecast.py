"""Forecast hourly event volume over the coming days, for capacity planning and alerting."""

import math
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    greatest,
    lit,
    percentile,
    sin,
    sqrt,
    tanh,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from forgelake.functions.events import has_type, row_count
from forgelake.functions.times import (
    HOUR,
    WEEK,
    hour_of_day,
    timestamp_or_now,
    seconds_between,
    add_interval,
    utc_day,
    utc_hour,
)
from forgelake.operators.periods import before
from forgelake.schemas import DETAIL_TABLES
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch, materialize

EVENT_TYPES = list(DETAIL_TABLES)
DAILY_HARMONICS = 2

HALF_LIFE = timedelta(weeks=4)
"""An observation of this age has half the training weight of the latest one."""

TREND_HORIZON = timedelta(days=3)
"""The trend is damped: its cumulative effect never exceeds that of a linear trend over this period."""

OUTLIER_FACTOR = 1.5
"""An hour that deviates from its hour-of-day median by this factor, beyond Poisson noise, is an outage or a spike."""


def forecast_hourly_events(
    facts: DataFrame, cutoff: datetime, hours: int = 72
) -> DataFrame:
    """Forecast each main event type for ``hours`` hours from ``cutoff``, training on all earlier events.

    The model is a Poisson regression with an intercept per type, and daily seasonality, a weekend effect and a
    trend shared by all types. For evaluation, each row also has the ``actual_count`` so far and a seasonal
    baseline, ``naive_count``: the count for the same hour a week earlier.
    """
    events = before(facts, timestamp_or_now(cutoff + HOUR * hours)).filter(
        col("type").isin(EVENT_TYPES)
    )
    type_counts = [
        count_if(has_type(event_type)).alias(event_type) for event_type in EVENT_TYPES
    ]
    hourly = materialize(
        events.groupBy(utc_hour().alias("event_hour")).agg(
            row_count("total"), *type_counts
        )
    )

    horizon_rows = [
        (event_type, cutoff + HOUR * step)
        for event_type in EVENT_TYPES
        for step in range(hours)
    ]
    horizon = create_literal_df(
        facts.sparkSession, horizon_rows, "type string, event_hour timestamp"
    )
    history = _unpivot_by_type(
        _with_outlier_weights(
            hourly.filter(col("event_hour") < timestamp_or_now(cutoff))
        ),
        "label",
        "credence",
    )

    join_keys = ["type", "event_hour"]
    previous_week = _unpivot_by_type(hourly, "naive_count").withColumn(
        "event_hour", add_interval("event_hour", WEEK)
    )
    return (
        _fit_and_forecast(history, horizon)
        .join(_unpivot_by_type(hourly, "actual_count"), join_keys, "left")
        .join(previous_week, join_keys, "left")
        .select(*join_keys, "actual_count", "naive_count", "forecast_count")
        .fillna(0, ["actual_count", "naive_count"])
    )


def _fit_and_forecast(history: DataFrame, horizon: DataFrame) -> DataFrame:
    latest = history.agg(unix_seconds(F.max("event_hour"))).first()[0]
    if latest is None:
        return horizon.withColumn("forecast_count", lit(0.0))
    age = (
        seconds_between("event_hour", timestamp_seconds(lit(latest)))
        / HALF_LIFE.total_seconds()
    )
    features = _features(age)
    weight = col("credence") * F.pow(lit(0.5), age)
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    with Scratch(history.sparkSession) as scratch:
        model = regression.fit(
            scratch.table(history.withColumns({"features": features, "weight": weight}))
        )
    return model.transform(horizon.withColumn("features", features)).withColumnRenamed(
        "prediction", "forecast_count"
    )


def _unpivot_by_type(
    hourly: DataFrame, value_col: str, *extra_id_cols: str
) -> DataFrame:
    return hourly.unpivot(
        ["event_hour", *extra_id_cols], EVENT_TYPES, "type", value_col
    )


def _with_outlier_weights(hourly: DataFrame) -> DataFrame:
    """Downweight outages and spikes, relative to the median for that hour of day in the surrounding two weeks."""
    rolling_window = (
        Window.partitionBy(hour_of_day("event_hour"))
        .orderBy("event_hour")
        .rowsBetween(-7, 7)
    )
    total, median = col("total"), col("usual")
    noise = 2 * sqrt(median)
    excess = (
        greatest(
            median / OUTLIER_FACTOR - total, total - median * OUTLIER_FACTOR, noise
        )
        / noise
    )
    return hourly.withColumn(
        "usual", percentile(total, 0.5).over(rolling_window)
    ).withColumn("credence", excess**-4)


def _features(age: Column) -> Column:
    angle = hour_of_day("event_hour") * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * k)
        for k in range(1, DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    is_weekend = weekday(utc_day("event_hour")) >= 5
    trend_scale = when(age < 0, TREND_HORIZON / HALF_LIFE).otherwise(1.0)
    values = [
        *map(has_type, EVENT_TYPES[1:]),
        *fourier_terms,
        is_weekend,
        trend_scale * tanh(age / trend_scale),
    ]
    return array_to_vector(array(*(value.cast("double") for value in values)))
