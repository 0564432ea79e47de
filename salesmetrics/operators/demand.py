"""How many units of each product a region will need in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import parse_date
from salesmetrics.session import checkpoint_root

YEAR = 12
PAIR = ["product_name", "region"]


def month_weights(totals: list[int], target: int) -> dict[int, float]:
    """Weights of the known months (0 to ``len(totals)`` - 1) whose weighted sum estimates month ``target``.

    The same calendar months of earlier years count alike, each raised by the
    growth of the latest year for every year in between. Without such a month,
    all months count alike.
    """
    known = len(totals)
    latest, previous = sum(totals[-YEAR:]), sum(totals[-2 * YEAR : -YEAR])
    growth = latest / previous if known >= 2 * YEAR and latest > 0 and previous > 0 else 1.0
    season = [m for m in range(known) if (target - m) % YEAR == 0]
    if not season:
        return {m: 1 / known for m in range(known)}
    return {m: growth ** ((target - m) // YEAR) / len(season) for m in season}


def demand_forecast(sales: DataFrame, tested: int = 3, ahead: int = 3) -> DataFrame:
    """Units and predicted units per product and region, for the last ``tested`` and the next ``ahead`` months.

    Lines count that have a valid date, product, region and quantity. The last
    ``tested`` months are predicted from the months before them alone, so they
    show how good the forecast is; later months are predicted from all. A
    prediction is the region's share of what the product should sell in that
    month, averaged with the pair's share of what all products should sell: the
    first knows the product's own season, the second is steadier. With no month
    before the tested ones there are no rows.

    Only monthly totals of all products reach the driver, one number a month.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    day = parse_date("date")
    units = (
        sales.select(*PAIR, (F.year(day) * YEAR + F.month(day) - 1).alias("month"), F.col("quantity").cast("long").alias("units"))
        .where("month is not null and product_name is not null and region is not null and units is not null")
        .groupBy(*PAIR, "month")
        .agg(F.sum("units").alias("units"))
        .checkpoint()
    )
    by_month = {r.month: r.units for r in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    first, months = min(by_month, default=0), max(by_month, default=-1) - min(by_month, default=0) + 1
    totals = [by_month.get(first + m, 0) for m in range(months)]
    if months <= tested:
        return spark.createDataFrame([], "product_name string, region string, year_month string, units long, predicted_units double")
    targets, weights = [], []
    for target in range(months - tested, months + ahead):
        known = months - tested if target < months else months
        weight = month_weights(totals[:known], target)
        expected = float(sum(w * totals[m] for m, w in weight.items()))
        facts = {
            "target": first + target,
            "known_until": first + known,
            "past": target < months,
            "all_expected": expected,
            "all_known": float(sum(totals[:known])),
        }
        targets.append(F.struct(*[F.lit(v).alias(k) for k, v in facts.items()]))
        weights += [(first + target, first + m, w) for m, w in weight.items()]
    weights = spark.createDataFrame(weights, "target int, month int, weight double")

    known = F.sum(F.when(F.col("month") < F.col("known_until"), F.col("units")).otherwise(0))
    each_target = units.select("*", F.inline(F.array(*targets)))
    pairs = each_target.groupBy(*PAIR, *facts).agg(
        known.alias("known"), F.sum(F.when(F.col("month") == F.col("target"), F.col("units")).otherwise(0)).alias("units")
    )
    products = pairs.groupBy("product_name", "target").agg(F.sum("known").alias("product_known"))
    seasons = (
        units.join(F.broadcast(weights), "month")
        .groupBy("product_name", "target")
        .agg(F.sum(F.col("weight") * F.col("units")).alias("product_expected"))
    )
    share = lambda expected, whole: F.coalesce(F.try_divide(F.col("known") * F.col(expected), F.col(whole)), F.lit(0.0))
    return (
        pairs.join(products, ["product_name", "target"])
        .join(seasons, ["product_name", "target"], "left")
        .select(
            *PAIR,
            F.format_string("%04d-%02d", F.floor(F.col("target") / YEAR), F.col("target") % YEAR + 1).alias("year_month"),
            F.when(F.col("past"), F.col("units")).alias("units"),
            ((share("product_expected", "product_known") + share("all_expected", "all_known")) / 2).alias("predicted_units"),
        )
    )
