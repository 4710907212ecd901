"""Rounding of doubles against exact arithmetic."""

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.columns import round_half_even


def test_round_half_even(spark):
    exact = [2.5, 3.5, -2.5, -3.5, 0.5, -0.5, 2.50004, 1000.50003, 2.4999, 0.0, 7.0, -7.49, 123456789012.5, 1e17, 4.500000001]
    noisy = {429873.49999999994: 429874.0, 2.5000000000000004: 2.0, -100.50000000000001: -100.0}  # a tie but for the last bits
    wanted = [float(Decimal(x).quantize(Decimal(1), ROUND_HALF_EVEN)) for x in exact] + list(noisy.values())
    df = spark.createDataFrame(list(enumerate([*exact, *noisy, None])), "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(round_half_even(F.col("x"))).collect()]
    assert got == [*wanted, None]
