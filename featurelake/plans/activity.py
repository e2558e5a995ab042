"""Distinct customers of any period from small stored summaries of single days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.functions import parse_date
from featurelake.plans.lending import DATE, ENTITY

#: 2 to this power cells per summary: 8 KB at most, whatever it covers, and a standard error of 0.8%.
SUMMARY_BITS = 14


def daily_summaries(ledger: DataFrame) -> DataFrame:
    """One mergeable summary per ledger date of the customers with a row of it.

    Every task summarises its own rows first, so no date gathers its rows.
    """
    return (ledger.select(ENTITY, parse_date(DATE).alias("day")).where("day IS NOT NULL").groupBy("day")
            .agg(F.hll_sketch_agg(ENTITY, SUMMARY_BITS).alias("customers")))


def active_customers(summaries: DataFrame) -> DataFrame:
    """Distinct customers from ``first_month`` to ``last_month``, for all pairs of months with activity.

    Reads the daily summaries alone; a customer active on many days counts once.
    """
    months = (summaries.groupBy(F.trunc("day", "month").alias("last_month"))
              .agg(F.hll_union_agg("customers").alias("customers")))
    until_here = Window.orderBy("last_month")  # one row per month
    pairs = (months.withColumn("firsts", F.collect_list("last_month").over(until_here))
             .withColumn("first_month", F.explode("firsts")))
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    return pairs.select("first_month", "last_month",
                        F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers"))
