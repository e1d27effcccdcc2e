"""How likely a night that still has units is to be sold out on the next scrape day.

The chance is learned from the snapshots of earlier days: of all nights that had
as many units, as long before the stay, how many were sold out a day later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.inventory import as_date
from lodgeflow.schemas import BED_FLAGS

CELL = ("ResortId", "PropertyTypeId", "BedType", "Date")
#: Nights with more units than this, or further away than so many weeks, are taken together.
_MOST_UNITS, _MOST_WEEKS = 12, 8
#: A group of nights is mixed with so many of average chance, so that a few nights don't decide alone.
_AVERAGE_NIGHTS = 20


def daily_units(history: DataFrame) -> DataFrame:
    """Units of every night and bed type that a day's snapshot lists; a null flag counts as set, a null count as 0."""
    units = [F.sum(F.when(F.coalesce(b, F.lit(True)), F.coalesce("AvailableCount", F.lit(0)))).alias(b) for b in BED_FLAGS]
    known = history.filter("ResortId IS NOT NULL AND PropertyTypeId IS NOT NULL AND Date IS NOT NULL")
    beds = F.explode(F.array(*[F.struct(F.lit(b).alias("BedType"), F.col(b).alias("units")) for b in BED_FLAGS]))
    return (known.groupBy("snapshot_date", "ResortId", "PropertyTypeId", "Date").agg(*units)
            .select("snapshot_date", "ResortId", "PropertyTypeId", "Date", beds.alias("bed"))
            .select("snapshot_date", *CELL[:2], "bed.BedType", "Date", "bed.units").filter("units IS NOT NULL"))


def sellout_forecast(history: DataFrame, as_of) -> DataFrame:
    """Chance of every night with units to be sold out a day later, for `as_of` (a test) and the day after.

    Each forecast learns from earlier days only. Returns `forecast_day`, the
    night's keys, `units_before` and `sellout_chance`, which is null if the
    earlier days list no night twice in a row.
    """
    units = daily_units(history)
    before = units.filter("units > 0").select(
        F.date_add("snapshot_date", 1).alias("day"), *CELL, F.col("units").alias("units_before"),
        F.least("units", F.lit(_MOST_UNITS)).alias("_few"))
    before = before.withColumn("_weeks", F.least(F.floor(F.datediff("Date", "day") / 7), F.lit(_MOST_WEEKS)))
    after = units.select(F.col("snapshot_date").alias("day"), *CELL, (F.col("units") <= 0).alias("sold_out"))
    counted = before.join(after, ["day", *CELL]).groupBy("day", "_few", "_weeks").agg(
        F.count(F.lit(1)).alias("nights"), F.count_if("sold_out").alias("sold"))

    days = F.explode(F.array(*[F.lit(as_date(as_of) + dt.timedelta(k)) for k in (0, 1)]))
    learned = counted.withColumn("forecast_day", days).filter(F.col("day") < F.col("forecast_day")).groupBy(
        "forecast_day", "_few", "_weeks").agg(F.sum("nights").alias("nights"), F.sum("sold").alias("sold"))
    all_groups = Window.partitionBy("forecast_day")  # a hundred rows at most
    average = F.sum("sold").over(all_groups) / F.sum("nights").over(all_groups)
    chance = (F.col("sold") + _AVERAGE_NIGHTS * average) / (F.col("nights") + _AVERAGE_NIGHTS)
    learned = learned.select("forecast_day", "_few", "_weeks", chance.alias("chance"), average.alias("average"))
    averages = learned.groupBy("forecast_day").agg(F.first("average").alias("average"))
    asked = before.withColumnRenamed("day", "forecast_day").filter(
        F.col("forecast_day").isin(*[as_date(as_of) + dt.timedelta(k) for k in (0, 1)]))
    return (asked.join(learned.drop("average"), ["forecast_day", "_few", "_weeks"], "left").join(averages, "forecast_day", "left")
            .select("forecast_day", *CELL, "units_before", F.coalesce("chance", "average").alias("sellout_chance")))


def forecast_error(forecast: DataFrame, history: DataFrame, day) -> DataFrame:
    """One row on how well the forecast for a past day did: `nights`, `sold_out`, both mean shares and `well_ordered`.

    `well_ordered` is the share of pairs of a sold-out and another night in which
    the sold-out one had the higher chance; equal chances count half.
    """
    came = daily_units(history.filter(F.col("snapshot_date") == F.lit(as_date(day)))).select(
        *CELL, (F.col("units") <= 0).alias("sold_out"))
    by_chance = (forecast.filter(F.col("forecast_day") == F.lit(as_date(day))).join(came, list(CELL)).groupBy("sellout_chance")
                 .agg(F.count_if("sold_out").alias("sold"), F.count_if(~F.col("sold_out")).alias("other")))
    lower = F.coalesce(F.sum("other").over(Window.orderBy("sellout_chance").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sold, other = F.sum("sold"), F.sum("other")
    return by_chance.withColumn("above", F.col("sold") * (lower + F.col("other") / 2)).agg(
        (sold + other).alias("nights"), sold.alias("sold_out"), F.try_divide(sold, sold + other).alias("sold_out_share"),
        F.try_divide(F.sum(F.col("sellout_chance") * (F.col("sold") + F.col("other"))), sold + other).alias("mean_chance"),
        F.try_divide(F.sum("above"), sold * other).alias("well_ordered"))
