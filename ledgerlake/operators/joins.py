"""Joins shared by the reports.

Facts (operations, credits, deposits) are reduced to one row per account
before they meet the ownership links, so a very busy account is combined
map-side instead of fanning out through the joins. The currency table is
broadcast only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import to_roubles

# Largest row count a dimension may have to be broadcast; wider tables take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the table
    is joined by a shuffle join, which AQE may still turn into a broadcast.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rates(currency: DataFrame) -> DataFrame:
    """Currency id and rate, ready to join as a broadcast dimension."""
    return bounded_broadcast(currency.select(F.col("id").alias("id_currency"), F.col("exchange2_rub").alias("rate")))


def links(t) -> DataFrame:
    """Ownership link rows (id_account, id_client) whose account exists.

    Every link row is kept, so a repeated link or a joint account counts once
    per row. Whether the client exists is decided where names are attached.
    """
    acc = t["account"].select(F.col("id").alias("id_account"))
    return (t["accountclient"].select("id_account", "id_client")
            .where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull())
            .join(acc, "id_account", "inner"))


def with_names(per_client: DataFrame, client: DataFrame, key: str = "id_client") -> DataFrame:
    """Attach client names, keeping only clients that exist; renames the key to ``id``."""
    names = client.select(F.col("id").alias(key), "name")
    return per_client.join(names, key, "inner").withColumnRenamed(key, "id")


def operation_totals_by_account(operation: DataFrame, currency: DataFrame) -> DataFrame:
    """One row per account: operation rows with a known currency and their rouble total.

    Rows are first summed per (account, currency) in whole units, which is
    exact and combines map-side, and converted once per group.
    """
    per_pair = (operation.where(F.col("id_account").isNotNull() & F.col("id_currency").isNotNull())
                .groupBy("id_account", "id_currency")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    return (per_pair.join(rates(currency), "id_currency", "inner")
            .groupBy("id_account")
            .agg(F.sum("n").alias("n"), F.sum(to_roubles("s", "rate")).alias("rub")))
