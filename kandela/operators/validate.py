"""Trade validation before aggregation.

Each row gets the name of the first rule it breaks, or null.  Rows with a null
reason are usable; the rest form the quarantine.  Odd times, price spikes,
repeats and null flags are not rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in the order they are checked.
RULES = ["null_id", "null_time", "null_price", "bad_price", "null_quantity", "bad_quantity"]


def finite_positive(c: Column) -> Column:
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c > 0)


def rule_reason() -> Column:
    """Name of the first rule a trade row breaks, or null."""
    return (
        F.when(F.col("trade_id").isNull(), "null_id")
        .when(F.col("time_ms").isNull(), "null_time")
        .when(F.col("price").isNull(), "null_price")
        .when(~finite_positive(F.col("price")), "bad_price")
        .when(F.col("quantity").isNull(), "null_quantity")
        .when(~finite_positive(F.col("quantity")), "bad_quantity")
    )


def with_reason(trades: DataFrame) -> DataFrame:
    return trades.withColumn("reason", rule_reason())


def split_valid(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``reason``, quarantined rows with ``reason``)."""
    tagged = with_reason(trades)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad
