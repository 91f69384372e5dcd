"""Daily sales per outlet some weeks ahead, from sums over the past year.

An outlet's own history gives its level; the growth over time and the pattern of the week come from all outlets that
sold through the whole year, because a single outlet's days vary too much to tell.  Days without sales count as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.sales import DAILY, OUTLET
from tillflow.schemas import MEASURE

YEAR_DAYS, LEAST_DAYS = 364, 28


def outlet_days(daily: DataFrame) -> DataFrame:
    """Sales per outlet and ``date`` over all order types of the daily mart."""
    return daily.groupBy(*OUTLET, F.col(DAILY + "date").alias("date")).agg(F.sum(DAILY + "sales_value").alias("sales"))


def day_factors(known: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """``date`` and ``factor``: sales of each of the ``days`` after ``end``, relative to the mean from ``start`` to ``end``.

    ``known`` has ``date`` and ``sales``.  A straight line through the days gives the growth, the mean of each weekday the week.
    """
    spark = known.sparkSession
    calendar = lambda first, n: spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    day, weekday = F.datediff("date", F.lit(start)), F.weekday("date").alias("weekday")
    totals = known.groupBy("date").agg(F.sum("sales").cast("double").alias("sales"))
    past = calendar(start, (end - start).days + 1).join(totals, "date", "left").select(
        day.alias("day"), weekday, F.coalesce("sales", F.lit(0.0)).alias("sales"))
    slope, base, mean = past.agg(F.regr_slope("sales", "day"), F.regr_intercept("sales", "day"), F.avg("sales")).first()
    if not mean or mean <= 0:
        return calendar(end + dt.timedelta(days=1), days).withColumn("factor", F.lit(1.0))
    week = past.groupBy("weekday").agg((F.avg("sales") / mean).alias("share"))
    growth = F.greatest((base + slope * day) / mean, F.lit(0.0))
    return calendar(end + dt.timedelta(days=1), days).select("date", weekday, growth.alias("growth")).join(week, "weekday").select(
        "date", (F.col("growth") * F.col("share")).alias("factor"))


def outlet_forecast(daily: DataFrame, first, end, days: int = 28) -> DataFrame:
    """Forecast and actual sales of the ``days`` after ``end``, for each outlet that sold from ``first`` to ``end``.

    Nothing after ``end`` has an influence on ``forecast``.  A new outlet's level is the mean since its first sale, over
    ``LEAST_DAYS`` at least.
    """
    end = dt.date.fromisoformat(str(end))
    start = max(end - dt.timedelta(days=YEAR_DAYS - 1), dt.date.fromisoformat(str(first)))
    sales = outlet_days(daily)
    past = sales.where(F.col("date").between(F.lit(str(first)).cast("date"), F.lit(end)))
    recent = F.when(F.col("date") >= F.lit(start), F.col("sales"))
    open_days = F.datediff(F.lit(end), F.greatest(F.min("date"), F.lit(start))) + 1
    levels = past.groupBy(*OUTLET).agg(F.min("date").alias("opened"), (
        F.coalesce(F.sum(recent), F.lit(0)).cast("double") / F.greatest(open_days, F.lit(LEAST_DAYS))).alias("level"))
    grown = past.where(F.col("date") >= F.lit(start)).join(
        levels.where(F.col("opened") <= F.date_add(F.lit(start), LEAST_DAYS)).select(*OUTLET), OUTLET, "left_semi")
    ahead = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=days)))
    return (levels.select(*OUTLET, "level", F.explode(ahead).alias("date"))
            .join(day_factors(grown, start, end, days), "date").join(sales, [*OUTLET, "date"], "left")
            .select(*OUTLET, "date", F.coalesce("sales", F.lit(0)).cast(MEASURE).alias("actual"),
                    (F.col("level") * F.col("factor")).alias("forecast")))
