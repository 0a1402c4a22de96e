"""Exact monetary arithmetic. Amounts remain decimals until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def line_gross() -> Column:
    """Return a receipt line's amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def line_net() -> Column:
    """Return a receipt line's amount after discount. Tills may send null for no discount."""
    return line_gross() - F.zeroifnull("discount")


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for use in charts and notebooks."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
