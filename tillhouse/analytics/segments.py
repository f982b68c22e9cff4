"""Customer segmentation by recency, frequency and monetary value (RFM).

Segments are k-means clusters initialised from equal-sized spend buckets. An iteration never increases within-cluster
variance, so the result is at least as good as those buckets, and it is deterministic. MLlib's k-means does not accept
initial centroids from Python, so each iteration is implemented here as one aggregation returning one row per segment.
"""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.operators.windows import number_rows
from tillhouse.session import cached, pin
from tillhouse.sources.warehouse import Warehouse

FEATURES = ["recency_days", "purchases", "spend"]
MODEL_TABLE = "customer_segment_model"
# K-means has converged when an iteration reassigns at most this fraction of the customers.
CONVERGENCE_THRESHOLD = 0.02

_SCALED_FEATURES = [f"_{feature}" for feature in FEATURES]
_MIN_STDDEV = 1e-12

Point = list[float]


def build_purchase_profiles(sales: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each customer with a dated sale. Recency is relative to the latest sale overall."""
    customers = pin(
        sales.dropna(subset=["customer_id", "sale_date"])
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("purchases"),
            money_sum_or_zero("total_amount").alias("spend"),
        )
    )
    recency = F.date_diff(customers.agg(F.max("last_sale")).scalar(), "last_sale")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation parameters for the log-transformed ``FEATURES``, and the segment centroids in that space."""

    means: Point
    scales: Point
    centres: list[Point]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` to each profile from :func:`build_purchase_profiles`."""
        return _with_nearest_centroid(
            self.place(profiles), self.centres, "segment"
        ).drop(*_SCALED_FEATURES)

    def place(self, profiles: DataFrame) -> DataFrame:
        """Add the log-transformed, standardised feature columns."""
        scaling = zip(_SCALED_FEATURES, FEATURES, self.means, self.scales)
        return profiles.withColumns(
            {
                name: (_log(feature) - mean) * scale
                for name, feature, mean, scale in scaling
            }
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save the model as a single-row table."""
        schema = (
            "means array<double>, scales array<double>, centres array<array<double>>"
        )
        model = F.from_json(F.lit(json.dumps(asdict(self))), schema)
        warehouse.table(MODEL_TABLE).replace(
            warehouse.spark.range(1, numPartitions=1).select(F.inline(F.array(model)))
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "SegmentModel":
        """Load the most recently saved model from a warehouse."""
        return cls(**warehouse.read(MODEL_TABLE).first().asDict())


def train_segment_model(profiles: DataFrame, num_segments: int = 5) -> SegmentModel:
    """Fit ``num_segments`` segments, or one per distinct profile if there are fewer."""
    row_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*[F.avg(_log(feature)) for feature in FEATURES]),
        F.array(*[F.stddev_pop(_log(feature)) for feature in FEATURES]),
    ).first()
    if not row_count:
        origin = [0.0] * len(FEATURES)
        return SegmentModel(origin, origin, [origin])

    model = SegmentModel(
        means, [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs], []
    )
    points = model.place(profiles).select("spend", "customer_id", *_SCALED_FEATURES)
    with cached(points):
        bucket = F.floor((F.col("place") - 1) * num_segments / row_count)
        seeds, _ = _compute_centroids(
            number_rows(points, "place").withColumns(
                {"segment": bucket, "earlier": bucket}
            )
        )
        return replace(
            model, centres=_run_kmeans(points, seeds, num_segments, row_count)
        )


def _run_kmeans(
    points: DataFrame, centroids: list[Point], num_segments: int, row_count: int
) -> list[Point]:
    """Run k-means iterations until the fraction of reassigned points is at most ``CONVERGENCE_THRESHOLD``."""
    previous = None
    while True:
        labelled = _with_nearest_centroid(
            _with_nearest_centroid(points, previous or centroids, "earlier"),
            centroids,
            "segment",
        )
        new_centroids, num_reassigned = _compute_centroids(labelled)
        if previous and num_reassigned <= CONVERGENCE_THRESHOLD * row_count:
            return previous
        previous, centroids = centroids, new_centroids
        if len(new_centroids) < num_segments and (
            outlier := _farthest_point(points, new_centroids)
        ):
            previous = None
            centroids = [*new_centroids, outlier]


def _compute_centroids(labelled: DataFrame) -> tuple[list[Point], int]:
    """Return the centroid of each non-empty ``segment`` and the number of points reassigned from ``earlier``."""
    segment_stats = labelled.groupBy("segment").agg(
        F.array(*[F.avg(feature) for feature in _SCALED_FEATURES]).alias("mean"),
        F.count_if(F.col("segment") != F.col("earlier")).alias("moved"),
    )
    rows = sorted(segment_stats.collect())
    return [row.mean for row in rows], sum(row.moved for row in rows)


def _farthest_point(points: DataFrame, centroids: list[Point]) -> Point | None:
    """Return the point farthest from its nearest centroid, or ``None`` if every point lies on a centroid.

    Used to reseed an empty segment.
    """
    distances = (
        _with_distances(points, centroids)
        .select(F.array_min("_distances"), F.array(*_SCALED_FEATURES))
        .toDF("gap", "point")
    )
    farthest = (
        distances.filter(F.col("gap") > _MIN_STDDEV**2)
        .orderBy(F.desc("gap"), "point")
        .first()
    )
    return farthest and farthest.point


def _log(feature: str) -> Column:
    return F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))


def _with_distances(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add ``_distances``: the squared Euclidean distance to each centroid.

    Centroids come from a single-row generator, as plain literals would make Spark compile new code every iteration.
    """
    coordinates = ", ".join(
        f"{value!r}D" for centroid in centroids for value in centroid
    )
    distances = []
    for centroid_id in range(len(centroids)):
        diffs = [
            f"({name} - get(_centres, {i}))"
            for i, name in enumerate(
                _SCALED_FEATURES, centroid_id * len(_SCALED_FEATURES)
            )
        ]
        distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
    with_centroids = points.selectExpr(
        "*", f"explode(array(array({coordinates}))) AS _centres"
    )
    return with_centroids.selectExpr(
        *points.columns, f"array({', '.join(distances)}) AS _distances"
    )


def _with_nearest_centroid(
    points: DataFrame, centroids: list[Point], output_column: str
) -> DataFrame:
    nearest = (
        f"int(array_position(_distances, array_min(_distances)) - 1) AS {output_column}"
    )
    return _with_distances(points, centroids).selectExpr(*points.columns, nearest)
