"""What loans and deposits will do to the bank's reserve in each currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.loans import payments_by_month
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.sources.tables import Tables

LAST_KNOWN_MONTH = dt.date(2023, 5, 1)


def _month(date: Column) -> Column:
    """The calendar month as a whole number, twelve to a year."""
    return F.year(date) * 12 + F.month(date) - 1


def reserve_forecast(t, after: dt.date = LAST_KNOWN_MONTH) -> DataFrame:
    """Per currency and month later than ``after``: loan payments, deposits to pay back, and the reserve they leave.

    A credit runs from the month after its start to the month of its end.
    Every batch of credits is summed by currency and month before it is
    shuffled, so what moves depends on the number of months, not of credits.
    """
    last_known = after.year * 12 + after.month - 1
    accounts = t["account"].where(F.col("id_currency").isNotNull()).select(F.col("id").alias("id_account"), "id_currency")
    credits = (t["credit"].join(accounts, "id_account")
               .select("id_currency", (_month(F.col("date_start")) + 1).alias("first"), _month(F.col("date_end")).alias("last"),
                       "sum", F.col("interest_rate").alias("rate"), F.col("payment_month").alias("payment"))
               .where((F.col("first") <= F.col("last")) & (F.col("last") > last_known)))
    paid = (credits.mapInPandas(payments_by_month(last_known), "id long, month int, payments_in double")
            .select("*", F.lit(0).cast("long").alias("deposits_out")))
    due = (t["deposit"].withColumn("month", _month(F.col("date_end"))).where(F.col("month") > last_known).join(accounts, "id_account")
           .select(F.col("id_currency").alias("id"), "month", F.lit(0.0).alias("payments_in"),
                   F.coalesce("sum", F.lit(0)).cast("long").alias("deposits_out")))
    monthly = paid.unionByName(due).groupBy("id", "month").agg(
        F.sum("payments_in").alias("payments_in"), F.sum("deposits_out").alias("deposits_out"))
    so_far = Window.partitionBy("id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row a month
    left = F.col("available") + F.sum(F.col("payments_in") - F.col("deposits_out")).over(so_far)
    return (monthly.join(bounded_broadcast(t["currency"].select("id", "available")), "id")
            .select("id", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                    "payments_in", "deposits_out", left.alias("reserve")))


def reserve_forecast_job(spark, tables_dir):
    return reserve_forecast(Tables(spark, tables_dir))
