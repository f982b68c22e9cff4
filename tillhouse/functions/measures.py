"""Sales measures, aggregated in two stages: partial totals per dimension key, then measures over those totals.

Monetary values stay decimal throughout. Sums ignore nulls and return null if there are no non-null values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of ``amount``."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact decimal sum of ``amount``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def partial_totals(id_column: str) -> list[Column]:
    """Return the additive aggregates over fact rows from which the measures below are computed."""
    return [
        F.sum("total_amount").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.count(id_column).alias("_transactions"),
        F.count("total_amount").alias("_amounts"),
    ]


def revenue() -> Column:
    """Sum the amounts charged, regardless of list prices."""
    return money_sum("_revenue")


def net_units() -> Column:
    """Sum the units sold, net of returns."""
    return F.sum("_units")


def transactions() -> Column:
    """Count the fact rows with a non-null id."""
    return F.coalesce(F.sum("_transactions"), F.lit(0))


def mean_amount() -> Column:
    """Return the unrounded mean of the non-null amounts."""
    return F.try_divide(F.sum("_revenue").cast("double"), F.sum("_amounts"))
