"""Hourly traffic forecasting based on daily and weekly seasonality."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.analytics.traffic import hourly_requests
from logweir.functions.numbers import total
from logweir.functions.times import HOUR, slot_start
from logweir.sources.scratch import stored_with

log = logging.getLogger(__name__)

# The baseline predicts the mean over this many hours before the forecast start.
BASELINE_HOURS = 21 * 24

# Days below this fraction of the request-weighted median daily volume come from clock errors
# or outages, and carry no seasonal signal.
_MIN_DAY_VOLUME_RATIO = 0.05

# Shrinkage factor for the weekday effect, which is estimated from only a few days.
_WEEKDAY_EFFECT_WEIGHT = 0.5


class Forecast(NamedTuple):
    """The hourly forecast, its mean absolute error (MAE), and the MAE of the recent-mean baseline."""

    hours: DataFrame
    error: float
    baseline_error: float


def traffic_forecast(
    requests: DataFrame, start: datetime, horizon_hours: int = 6 * 24
) -> Forecast:
    """Return forecast and actual request counts for `horizon_hours` from `start`, which must be on the hour.

    The model is fitted on all earlier days. Each hour's forecast is the median for its time of day,
    scaled by a weekday factor. Medians make the forecast robust to past outages and traffic spikes.
    """
    first_hour = int(start.timestamp()) // HOUR
    in_baseline = F.col("hour").between(first_hour - BASELINE_HOURS, first_hour - 1)
    series, metrics = stored_with(
        hourly_requests(requests), recent=total(F.when(in_baseline, F.col("requests")))
    )

    history = _drop_low_volume_days(
        _with_calendar_features(series.filter(F.col("hour") < first_hour))
    )
    hourly_medians = history.groupBy("time_of_day").agg(
        F.median("requests").alias("usual")
    )
    daily_factors = (
        history.join(hourly_medians, "time_of_day")
        .groupBy("weekday", "day")
        .agg(F.try_divide(F.sum("requests"), F.sum("usual")).alias("level"))
    )
    weekday_factors = daily_factors.groupBy("weekday").agg(
        (1 + (F.median("level") - 1) * _WEEKDAY_EFFECT_WEIGHT).alias("level")
    )

    horizon = _with_calendar_features(
        requests.sparkSession.range(
            first_hour, first_hour + horizon_hours, numPartitions=1
        ).toDF("hour")
    )
    joined = (
        horizon.join(series, "hour", "left")
        .join(hourly_medians, "time_of_day", "left")
        .join(weekday_factors, "weekday", "left")
    )
    forecast, errors = stored_with(
        joined.fillna({"requests": 0, "usual": 0.0, "level": 1.0}).select(
            slot_start(F.col("hour"), HOUR).alias("hour_start"),
            F.col("requests").alias("actual"),
            (F.col("usual") * F.col("level")).alias("forecast"),
        ),
        error=F.avg(F.abs(F.col("actual") - F.col("forecast"))),
        baseline_error=F.avg(
            F.abs(F.col("actual") - metrics["recent"] / BASELINE_HOURS)
        ),
    )
    log.info(
        "traffic forecast: mean absolute error %(error).2f, against %(baseline_error).2f for the baseline",
        errors,
    )
    return Forecast(forecast, **errors)


def _with_calendar_features(df: DataFrame) -> DataFrame:
    day = F.floor(F.col("hour") / 24)
    return df.withColumns(
        {"day": day, "weekday": F.pmod(day, 7), "time_of_day": F.pmod("hour", 24)}
    )


def _drop_low_volume_days(history: DataFrame) -> DataFrame:
    daily_volumes = history.groupBy("day").agg(F.sum("requests").alias("size"))
    weighted_median = (
        daily_volumes.agg(F.percentile("size", 0.5, F.col("size"))).first()[0] or 0
    )
    return history.join(
        daily_volumes.filter(F.col("size") >= weighted_median * _MIN_DAY_VOLUME_RATIO),
        "day",
        "left_semi",
    )
