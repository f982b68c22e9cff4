"""Forecast daily sales counts per category.

    forecast = average daily sales of the category
               x chain-wide weekday factor x category deviation from that factor
               x chain-wide recent growth  x category deviation from that growth

Each factor is the ratio of observed to expected sales, smoothed by adding ``PRIOR_SALES`` to both. High-volume
categories keep their own pattern, low-volume ones shrink towards the chain's, and with little data the forecast
falls back to the average.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_range
from tillhouse.operators.joins import skew_join
from tillhouse.operators.star import PRODUCT, Star
from tillhouse.session import pin

PRIOR_SALES = 100
# Use whole weeks so that weekday effects do not bias the recent level.
RECENT_DAYS = 56

_WEEKDAYS = range(7)


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def weekdays(self, weekday: int) -> int:
        """Count the occurrences of ``weekday`` in the period, where Monday is 0."""
        return len(range((weekday - self.first.weekday()) % 7, self.days, 7))

    def tail(self, days: int) -> "Period":
        """Return the period covering the last ``days`` days."""
        return Period(self.last - timedelta(days - 1), self.last)

    def holds(self, date_column: str) -> Column:
        """Return a predicate that is true when ``date_column`` falls within the period."""
        return F.col(date_column).between(self.first, self.last)


def daily_demand(star: Star) -> DataFrame:
    """Count ``sales`` per category and date. A product in several categories uses only the first in sort order."""
    categories = (
        star.members(PRODUCT)
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
        .dropna()
    )
    dated_sales = star.sales.select("product_id", "sale_date").dropna()
    categorised_sales = skew_join(dated_sales, categories, "product_id")
    return categorised_sales.groupBy("category", "sale_date").agg(
        F.count("*").alias("sales")
    )


def train_demand_model(demand: DataFrame, training: Period) -> DataFrame:
    """Fit expected sales per weekday (``by_weekday``, Monday first) for each category sold in the training period."""

    def sum_sales_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sales")).otherwise(0))

    recent = training.tail(min(RECENT_DAYS, training.days))
    aggs = [
        F.sum("sales").alias("total"),
        sum_sales_if(recent.holds("sale_date")).alias("recent"),
        *[
            sum_sales_if(F.weekday("sale_date") == weekday).alias(f"weekday_{weekday}")
            for weekday in _WEEKDAYS
        ],
    ]
    train_df = demand.filter(training.holds("sale_date"))
    totals = (
        train_df.groupBy("category")
        .agg(*aggs)
        .withColumn("chain", train_df.agg(F.struct(*aggs)).scalar())
    )
    rate = F.col("total") / training.days
    chain_rate = F.col("chain.total") / training.days

    def compute_factor(count_column: str, days: int) -> Column:
        chain_factor = (F.col("chain")[count_column] + PRIOR_SALES) / (
            chain_rate * days + PRIOR_SALES
        )
        return (
            chain_factor
            * (F.col(count_column) + PRIOR_SALES)
            / (rate * days * chain_factor + PRIOR_SALES)
        )

    level = rate * compute_factor("recent", recent.days)
    by_weekday = [
        level * compute_factor(f"weekday_{weekday}", training.weekdays(weekday))
        for weekday in _WEEKDAYS
    ]
    return totals.select("category", F.array(*by_weekday).alias("by_weekday"))


def forecast_demand(model: DataFrame, period: Period) -> DataFrame:
    """Return ``forecast_sales`` for each category in a trained model and each day in ``period``."""
    days = model.withColumn(
        "sale_date", F.explode(date_range(F.lit(period.first), F.lit(period.last)))
    )
    return days.select(
        "category",
        "sale_date",
        F.get("by_weekday", F.weekday("sale_date")).alias("forecast_sales"),
    )


def backtest_demand(star: Star, holdout_days: int = 28) -> DataFrame:
    """Compare actual and forecast sales over the last ``holdout_days`` days, training only on earlier data."""
    demand = pin(daily_demand(star))
    min_date, max_date = demand.agg(F.min("sale_date"), F.max("sale_date")).first()
    history = Period(min_date or date.today(), max_date or date.today())
    holdout = history.tail(holdout_days)
    model = train_demand_model(
        demand, Period(history.first, holdout.first - timedelta(1))
    )
    return (
        forecast_demand(model, holdout)
        .join(
            demand.filter(holdout.holds("sale_date")), ["category", "sale_date"], "left"
        )
        .select(
            "category",
            "sale_date",
            F.coalesce("sales", F.lit(0)).alias("actual_sales"),
            "forecast_sales",
        )
    )
