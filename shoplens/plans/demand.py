"""How demand reacts to price, and how much of every product will be bought next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import parse_number
from shoplens.functions.text import product_key
from shoplens.functions.time import DEFAULT_TIME_ZONE, local_month, local_time
from shoplens.operators.pricing import item_keys
from shoplens.sources.snapshots import ensure_checkpoint_dir

ELASTICITY_COLUMNS = ["category_level_1", "product_key", "purchased_at", "unit_price", "amount", "total_price"]


def price_elasticity(ledger: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Per top-level category, the percentage by which units rise when a price rises by one percent.

    ``ledger`` has ``ELASTICITY_COLUMNS``. Each product is compared with itself only: days on which it
    was cheaper than on its other days against the units sold then, both as logarithms. The result is null
    where no product was sold at two prices. Lines are reduced to product days first, so a hot
    product has no more rows than there are days.
    """
    day = F.to_date(local_time("purchased_at", time_zone)).alias("day")
    sold = ledger.where("unit_price > 0 AND amount > 0 AND product_key IS NOT NULL AND purchased_at IS NOT NULL")
    days = sold.groupBy("category_level_1", "product_key", day).agg(
        F.sum("amount").cast("double").alias("units"), F.sum("total_price").cast("double").alias("paid")
    )
    days = days.withColumn("price", F.col("paid") / F.col("units"))
    x, y, n = F.ln("price"), F.ln("units"), F.count("*")
    # Rounding must not turn one price into a difference of prices.
    varied = F.min("price") < F.max("price")
    products = days.groupBy("category_level_1", "product_key").agg(
        n.alias("days"),
        F.when(varied, F.covar_pop(x, y) * n).otherwise(0.0).alias("together"),
        F.when(varied, F.var_pop(x) * n).otherwise(0.0).alias("spread"),
    )
    slope = F.sum("together") / F.nullif(F.sum("spread"), F.lit(0.0))
    return products.groupBy("category_level_1").agg(
        # Adding zero turns -0.0 into 0.0.
        (F.round(slope, 6) + 0.0).alias("elasticity"),
        F.count("*").alias("products"),
        F.sum("days").alias("product_days"),
    )


# Months on which the forecasting methods are compared before one is chosen: a whole year shows its seasons.
TRIAL_MONTHS = 12


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def demand_forecast(
    lines: DataFrame, purchases: DataFrame, products: DataFrame, time_zone: str = DEFAULT_TIME_ZONE, trials: int = TRIAL_MONTHS
) -> DataFrame:
    """Units of every product in the latest month and the one after, beside what was sold.

    Three methods compete: the month before, the same month a year before, and the mean of all months
    so far. For each forecast month, the one with the least squared error over up to
    ``trials`` earlier months is used for all products, so a forecast never sees its own month.
    Without earlier months to try them on, it is the mean. Products appear once they have been sold.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    dated = purchases.where("purchased_at IS NOT NULL").select("purchase_id", local_month("purchased_at", time_zone).alias("month"))
    bought = lines.select("purchase_id", "item_id", parse_number("amount").alias("amount")).where("amount IS NOT NULL")
    per_item = bought.join(dated, "purchase_id").groupBy("item_id", "month").agg(F.sum("amount").alias("units"))
    keys = item_keys(products, product_key("item_url", "item_name")).where("product_key IS NOT NULL")
    per_month = per_item.join(keys, "item_id").groupBy("product_key", "month").agg(F.sum("units").alias("units"))
    per_month = per_month.checkpoint(eager=True)
    first, latest = per_month.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([], "product_key string, month date, forecast double, sold decimal(38,0)")

    # One row per product with its units by month, the first month at place 0: as long as the history, not as the lines.
    last = (latest.year - first.year) * 12 + latest.month - first.month
    place = F.months_between("month", F.lit(first)).cast("int")
    history = per_month.groupBy("product_key").agg(F.map_from_entries(F.collect_list(F.struct(place, "units"))).alias("by_place"))
    units = F.transform(F.sequence(F.lit(0), F.lit(last)), lambda i: F.coalesce(F.try_element_at("by_place", i), F.lit(0)).cast("double"))
    history = history.select("product_key", "by_place", units.alias("units"))

    def forecasts(target: int) -> dict[str, Column]:
        found = {"mean": _total(F.slice("units", 1, target)) / target, "month before": F.col("units")[target - 1]}
        return found | ({"year before": F.col("units")[target - 12]} if target >= 12 else {})

    def known(target: int) -> Column:
        """Whether the product was sold before the month at place ``target``."""
        return F.array_min(F.map_keys("by_place")) < target

    tried = range(max(last + 1 - trials - 1, 1), last + 1)
    errors = {
        (target, name): F.sum(F.when(known(target), F.pow(value - F.col("units")[target], F.lit(2))))
        for target in tried
        for name, value in forecasts(target).items()
    }
    measured = dict(zip(errors, history.agg(*errors.values()).first())) if errors else {}

    def chosen(target: int) -> Column:
        past = [t for t in tried if target - trials <= t < target]
        # Methods are compared over the same months, so a year's history comes first if there is more.
        past = [t for t in past if t >= 12] or past
        fair = [name for name in forecasts(target) if all((t, name) in measured for t in past)]
        return forecasts(target)[min(fair, key=lambda name: sum(measured[t, name] or 0.0 for t in past))]

    def month(target: int) -> DataFrame:
        sold = F.coalesce(F.try_element_at("by_place", F.lit(target)), F.lit(0)) if target <= last else F.lit(None)
        return history.where(known(target)).select(
            "product_key",
            F.add_months(F.lit(first), target).alias("month"),
            chosen(target).alias("forecast"),
            sold.cast("decimal(38,0)").alias("sold"),
        )

    return reduce(DataFrame.unionByName, [month(target) for target in (last, last + 1) if target > 0])
