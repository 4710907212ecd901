"""Operations that arrive in deliveries, which may overlap.

A delivery's rows are checked against the other tables and against the
operations stored before. Accepted rows, refused ones and the currency totals
are written together and count from the moment that all three are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import rates
from ledgerlake.plans.checked_load import orphans, refuse
from ledgerlake.schema import FOREIGN_KEYS, TABLE_DDL, columns_of
from ledgerlake.session import stored
from ledgerlake.streaming.sinks import BatchLog

TOTALS_DDL = "delivery int, id_currency bigint, added bigint, operations bigint, amounts bigint, amount decimal(38,0)"


def load_delivery(rows: DataFrame, delivery: int, tables, log: BatchLog) -> None:
    """Store a delivery of operations, unless it is stored already. Deliveries come in the order of their numbers.

    ``tables`` has the current account, card and currency tables. A row is
    refused with the column that names no row there, with ``stored`` if an
    earlier delivery brought its id, or with ``copy`` if this one did.
    """
    if delivery in log.batches():
        return
    rows = stored(rows.select(*columns_of("operation")), "delivery")
    judged = rows.withColumn("rule", F.lit(None).cast("string"))
    for child, column, parent in FOREIGN_KEYS:
        if child == "operation":
            judged = refuse(judged, F.col(column), orphans(rows, column, tables[parent]), column)
    # From here on rows stay where their ids put them, so they are moved once.
    known = log.read("operation", TABLE_DDL["operation"], before=delivery).select(F.col("id").alias("key")).distinct()
    judged = refuse(judged, F.col("id"), known, "stored")
    copy = F.row_number().over(Window.partitionBy("id", "rule").orderBy(*columns_of("operation"))) > 1
    judged = stored(judged.withColumn("rule", F.coalesce("rule", F.when(copy, F.lit("copy")))), "judged")
    accepted = judged.where("rule is null").drop("rule")

    before = log.latest("totals", TOTALS_DDL, before=delivery)
    added = accepted.where("id_currency is not null").groupBy("id_currency").agg(
        F.count(F.lit(1)).alias("added"), F.count("amount").alias("amounts"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,0)").alias("amount"))
    totals = (before.withColumn("added", F.lit(0).cast("long")).drop("delivery")
              .unionByName(added.withColumn("operations", F.col("added"))).groupBy("id_currency")
              .agg(*(F.sum(c).cast("decimal(38,0)" if c == "amount" else "long").alias(c) for c in ("added", "operations", "amounts", "amount")))
              .withColumn("delivery", F.lit(delivery)))
    log.write(delivery, {"operation": accepted, "refused": judged.where("rule is not null").withColumn("delivery", F.lit(delivery)),
                         "totals": totals.select("delivery", "id_currency", "added", "operations", "amounts", "amount")})


def delivery_totals(log: BatchLog, currency: DataFrame) -> DataFrame:
    """Operations and rouble value per currency after every delivery. The value is null without an amount or a rate."""
    value = F.when(F.col("amounts") > 0, F.col("amount").cast("double") * F.col("rate"))
    return (log.read("totals", TOTALS_DDL).join(rates(currency), "id_currency", "left")
            .select("delivery", "id_currency", "added", "operations", value.alias("sum_rub")))
