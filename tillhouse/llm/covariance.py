"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark expressions.

A group's estimate is the mean and covariance of the fraction of its rows with the smallest covariance determinant.
It is computed with concentration steps, or C-steps (Rousseeuw and Van Driessen, "A fast algorithm for the minimum
covariance determinant estimator", 1999), from deterministic initial estimates. Each covariance is regularised by
adding the identity matrix, as in Boudt et al. (2020), so features must be scaled to make a difference of 1 negligible.

Each step aggregates moments map-side by group and distance bucket, so a group of any size is reduced to a few hundred
rows before the shuffle. The sums use integer arithmetic, so the result does not depend on partitioning.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.session import pin, create_scratch_dir

SUPPORT_FRACTION = 0.6
MAX_STEPS = 12
# Stop iterating once no group's log-determinant decreases by more than this, which is under 1% along each axis.
TOLERANCE = 0.1

# Quantization resolution: steps per feature unit, and buckets per unit of log squared distance.
_FEATURE_STEPS, _DISTANCE_STEPS = 32, 64


class RobustEstimator:
    """MCD estimator for a materialized table with a ``group`` column and an even number of non-null ``features``."""

    def __init__(
        self,
        features: Sequence[str],
        support_fraction: float = SUPPORT_FRACTION,
        max_steps: int = MAX_STEPS,
    ):
        self._features = list(features)
        self._support = support_fraction
        self._max_steps = max_steps
        self._pairs = list(combinations_with_replacement(range(len(features)), 2))

    def fit(self, df: DataFrame) -> DataFrame:
        """Return the ``centre``, ``precision`` matrix (upper triangle) and ``log_determinant`` of each ``group``."""
        with create_scratch_dir(df.sparkSession, "estimates") as scratch_dir:
            # Use half the support in the first step to fit the local shape without including an outlier cluster.
            initial = self._concentrate(
                df, pin(self._starts(df), scratch_dir), self._support / 2
            )
            estimates = pin(
                initial.drop("gain").withColumn("log_determinant", F.lit(math.inf)),
                scratch_dir,
            )
            for _ in range(0 if estimates.isEmpty() else self._max_steps):
                observation = Observation()
                updated = self._concentrate(df, estimates, self._support)
                estimates = pin(
                    updated.observe(observation, F.max("gain").alias("gain")),
                    scratch_dir,
                ).drop("gain")
                if observation.get["gain"] < TOLERANCE:
                    break
            best = F.min(
                F.struct("log_determinant", "start", "centre", "precision")
            ).alias("best")
            return pin(
                estimates.groupBy("group")
                .agg(best)
                .select("group", "best.*")
                .drop("start")
            )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance. Rows must already be joined to their group's estimate."""
        deviations = [
            f"({name} - centre[{index}])" for index, name in enumerate(self._features)
        ]
        terms = [
            f"{1 + (i != j)} * precision[{index}] * {deviations[i]} * {deviations[j]}"
            for index, (i, j) in enumerate(self._pairs)
        ]
        return F.abs(F.expr(" + ".join(terms)))

    def _rounded(self) -> list[str]:
        return [f"bigint(rint({name} * {_FEATURE_STEPS}))" for name in self._features]

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build initial estimates with identity precision at the feature histograms' medians and lower quartiles."""
        values = df.selectExpr(
            "group",
            f"posexplode(array({', '.join(self._rounded())})) AS (feature, value)",
        )
        feature_window = Window.partitionBy("group", "feature")
        cdf = F.sum("count").over(feature_window.orderBy("value")) / F.sum(
            "count"
        ).over(feature_window)
        histograms = (
            values.groupBy("group", "feature", "value").count().withColumn("share", cdf)
        )
        upper_tails = histograms.withColumn(
            "start", F.explode(F.lit([0.25, 0.5]))
        ).filter("share >= start")
        centre = [
            f"min(value) FILTER (WHERE feature = {i}) / {_FEATURE_STEPS}"
            for i in range(len(self._features))
        ]
        initial_columns = {
            "precision": F.lit([float(i == j) for i, j in self._pairs]),
            "log_determinant": F.lit(math.inf),
        }
        centres = upper_tails.groupBy("group", "start").agg(
            F.expr(f"array({', '.join(centre)}) AS centre")
        )
        return centres.withColumns(initial_columns)

    def _concentrate(
        self, df: DataFrame, estimates: DataFrame, support_fraction: float
    ) -> DataFrame:
        """Run one C-step: refit on the nearest ``support_fraction`` of rows, rounded up to a whole distance bucket."""
        x = self._rounded()
        n_features = len(self._features)
        moments = {"n": "1"} | {f"s{i}": x[i] for i in range(n_features)}
        moments |= {f"s{i}_{j}": f"{x[i]} * {x[j]}" for i, j in self._pairs}
        estimate_key = ["group", "start", "log_determinant"]
        bucket = F.floor(F.log1p(self.squared_distance()) * _DISTANCE_STEPS).alias(
            "band"
        )
        buckets = skew_join(df, estimates, "group").groupBy(*estimate_key, bucket)
        buckets = buckets.agg(
            *[F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()]
        )

        estimate_window = Window.partitionBy(*estimate_key)
        n_closer = F.sum("n").over(estimate_window.orderBy("band")) - F.col("n")
        support_buckets = buckets.withColumn(
            "inner", n_closer < support_fraction * F.sum("n").over(estimate_window)
        ).filter(F.col("inner"))
        sums = support_buckets.groupBy(*estimate_key).agg(
            *[F.expr(f"sum({name}) AS {name}") for name in moments]
        )
        # Consistency correction: the central fraction of a normal sample underestimates variance by a known factor.
        scale = (
            support_fraction
            / chi_square_cdf(
                chi_square_quantile(support_fraction, n_features), n_features + 2
            )
            / _FEATURE_STEPS**2
        )
        entries = {
            (i, j): f"{scale}D * (s{i}_{j} / n - s{i} / n * (s{j} / n))"
            for i, j in self._pairs
        }
        covariances = sums.selectExpr(
            "group",
            "start",
            "log_determinant AS before",
            f"array({', '.join(f's{i} / n / {_FEATURE_STEPS}' for i in range(n_features))}) AS centre",
            *[
                f"{entry} + {int(i == j)} AS a{i}_{j}"
                for (i, j), entry in entries.items()
            ],
        )
        return (
            self._inverted(covariances)
            .withColumn("gain", F.expr("before - log_determinant"))
            .drop("before")
        )

    def _inverted(self, matrices: DataFrame) -> DataFrame:
        """Replace the covariance entries with ``precision`` and ``log_determinant`` using the sweep operator."""

        def entry(i: int, j: int) -> str:
            return f"a{min(i, j)}_{max(i, j)}"

        def sweep_entry(i: int, j: int, pivot: int) -> str:
            if pivot in (i, j):
                return f"{-1 if i == j else entry(i, j)} / {entry(pivot, pivot)}"
            return f"{entry(i, j)} - {entry(i, pivot)} * {entry(pivot, j)} / {entry(pivot, pivot)}"

        entry_columns = [entry(i, j) for i, j in self._pairs]
        other_columns = [
            f"`{name}`" for name in matrices.columns if name not in entry_columns
        ]
        matrices = matrices.withColumn("log_determinant", F.lit(0.0))
        for pivot in range(len(self._features)):
            matrices = matrices.selectExpr(
                *other_columns,
                f"log_determinant + ln({entry(pivot, pivot)}) AS log_determinant",
                *[
                    f"{sweep_entry(i, j, pivot)} AS {entry(i, j)}"
                    for i, j in self._pairs
                ],
            )
        return matrices.selectExpr(
            *other_columns,
            f"array(-{', -'.join(entry_columns)}) AS precision",
            "log_determinant",
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using its closed form for an even number of degrees of freedom."""
    if dof % 2:
        raise ValueError("The number of degrees of freedom must be even")
    return 1 - math.exp(-value / 2) * sum(
        (value / 2) ** k / math.factorial(k) for k in range(dof // 2)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
