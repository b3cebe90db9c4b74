"""Predict trip duration and tip probability.

Both are ridge-penalised linear models over a few numeric features and many one-hot categorical
features (``traits``), such as "starts in zone 7". Zones with few trips shrink toward their district,
and unseen or missing values contribute nothing. Training trips are first aggregated into cells of
identical feature values, which bounds the size of the solver's input. No rows are sampled and no
rare categories are dropped. Both fits use Spark's linear regression, which has no feature limit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.geo import straight_miles
from curbline.operators.cleaning import VALID_DURATION_FILTER
from curbline.operators.lookup import LookupTable
from curbline.scratch import cached, materialize_with_metrics

Solver = Callable[[DataFrame, float], LinearRegressionModel]

_HASH_SPACE_SIZE = 2**31 - 1
# Newton's method converges quadratically, so after a step this small the next is well below the rounding precision.
_STEP_TOLERANCE = 1e-4
# Round predictions so they do not depend on floating-point summation order across tasks.
_DECIMALS = 6


def _with_zone_attributes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the district and vertex centroid of each trip's pickup and dropoff zones."""
    centroid_sql = "try_divide(aggregate(boundary.{0}, 0d, (total, value) -> total + value), size(boundary))"
    centroid_exprs = (
        f"{centroid_sql.format('lon')} as longitude",
        f"{centroid_sql.format('lat')} as latitude",
    )
    zone_lookup = LookupTable(
        zones.selectExpr("location_id as location", "district", *centroid_exprs)
    )
    for prefix in ("pickup", "dropoff"):
        aliases = {name: f"{prefix}_{name}" for name in zone_lookup.table.columns}
        trips = zone_lookup.join(trips, [f"{prefix}_location"], "left", aliases)
    return trips


def _train_test_split(
    df: DataFrame, first_test_day: dt.date | str
) -> tuple[DataFrame, DataFrame]:
    is_train = F.expr(
        f"pickup_dt < timestamp_ntz'{dt.date.fromisoformat(str(first_test_day))}'"
    )
    return df.filter(is_train), df.filter(~is_train)


def _fit_least_squares(cells: DataFrame, ridge: float) -> LinearRegressionModel:
    """Minimise the weighted squared error plus ``ridge`` times the squared coefficients."""
    variance = "sum(weight * label * label) / sum(weight) - pow(sum(weight * label) / sum(weight), 2)"
    total_weight, label_std = cells.selectExpr(
        "sum(weight)", f"sqrt(greatest({variance}, 0))"
    ).first()
    # Spark applies regParam per unit of weight and divides it by the label standard deviation.
    estimator = LinearRegression(
        weightCol="weight",
        regParam=ridge * label_std / total_weight,
        standardization=False,
        maxIter=10_000,
        tol=1e-14,
    )
    return estimator.fit(cells)


def _fit_logistic(cells: DataFrame, ridge: float) -> LinearRegressionModel:
    """Fit penalised log-odds by iteratively reweighted least squares (Newton's method)."""
    scored = cells.withColumn("prediction", F.lit(0.0))
    while True:
        linearised = scored.selectExpr(
            "*", "1 / (1 + exp(-prediction)) as chance"
        ).selectExpr(
            "features",
            "prediction as before",
            "prediction + (label - chance) / (chance * (1 - chance)) as label",
            "weight * chance * (1 - chance) as weight",
        )
        model = _fit_least_squares(linearised, ridge)
        if (
            model.transform(linearised)
            .selectExpr("max(abs(prediction - before))")
            .first()[0]
            <= _STEP_TOLERANCE
        ):
            return model
        scored = model.transform(cells)


class _CellModel:
    """A linear model fitted to each cell's mean ``label``, weighted by the cell's row count."""

    def __init__(
        self,
        traits: Mapping[str, Sequence[str]],
        numbers: Sequence[str],
        fallback: float,
        link: str,
    ):
        self.traits = traits
        self.numbers = list(numbers)
        self.fallback = fallback
        self.link = link

    def predict(
        self, solver: Solver, ridge: float, train_df: DataFrame, test_df: DataFrame
    ) -> DataFrame:
        """Fit on ``train_df`` and add ``prediction`` to ``test_df``, applying the ``link`` SQL to the linear output."""
        group_cols = sorted(
            {*self.numbers, *(col for cols in self.traits.values() for col in cols)}
        )
        cells, metrics = materialize_with_metrics(
            train_df.groupBy(*group_cols).agg(
                F.avg("label").alias("label"), F.count("*").alias("weight")
            ),
            trips=F.sum("weight"),
            least=F.min("label"),
            greatest=F.max("label"),
        )
        if metrics["least"] == metrics["greatest"]:
            return test_df.withColumn(
                "prediction",
                F.lit(metrics["least"] if metrics["trips"] else self.fallback),
            )

        num_partitions = cells.sparkSession.sparkContext.defaultParallelism
        cells = cells.repartition(num_partitions).withColumn("traits", self._traits())
        encoder = PipelineModel(
            [
                CountVectorizer(
                    inputCol="traits", outputCol="flags", vocabSize=_HASH_SPACE_SIZE
                ).fit(cells),
                VectorAssembler(
                    inputCols=["flags", *self.numbers], outputCol="features"
                ),
            ]
        )
        with cached(
            encoder.transform(cells).select("features", "label", "weight")
        ) as features:
            model = solver(features, ridge)
        predictions = model.transform(
            encoder.transform(test_df.withColumn("traits", self._traits()))
        )
        return predictions.withColumn("prediction", F.expr(self.link))

    def _traits(self) -> Column:
        return F.array(
            *[
                F.concat_ws("=", F.lit(feature), *cols)
                for feature, cols in self.traits.items()
            ]
        )


_DURATION_MODEL = _CellModel(
    traits={
        "hour": ["hour"],
        "weekend": ["is_weekend"],
        "weekend hour": ["is_weekend", "hour"],
        "from": ["pickup_location"],
        "to": ["dropoff_location"],
        "from district": ["pickup_district"],
        "to district": ["dropoff_district"],
        "miles from": ["miles_source"],
    },
    numbers=["log_miles", "log_miles_squared"],
    fallback=2.5,
    link="prediction",
)

_TIP_MODEL = _CellModel(
    traits={
        "hour": ["hour"],
        "weekend": ["is_weekend"],
        "from": ["pickup_location"],
        "from district": ["pickup_district"],
        "to district": ["dropoff_district"],
        "fare": ["fare_band"],
    },
    numbers=["log_fare"],
    fallback=0.5,
    link="1 / (1 + exp(-prediction))",
)


def predict_durations(
    trips: DataFrame, zones: DataFrame, first_test_day: dt.date | str
) -> DataFrame:
    """Train on trips before ``first_test_day`` and predict durations in minutes from that day on.

    Uses only features known at pickup: time, locations and distance. The model fits log duration,
    which makes traffic effects multiplicative and targets the median. If the metered distance is
    missing or implausible, it falls back to the distance between zone centroids.
    """
    metered = F.expr(
        "if(trip_distance between 0.05 and 100, double(trip_distance), null)"
    )
    enriched = _with_zone_attributes(
        trips.filter(VALID_DURATION_FILTER), zones
    ).withColumns({"metered": metered, "mapped": straight_miles()})
    features = enriched.selectExpr(
        "*",
        "ln(trip_duration_mins) as label",
        "hour(pickup_dt) as hour",
        "weekday(date(pickup_dt)) >= 5 as is_weekend",
        "case when metered is not null then 'meter' when mapped is not null then 'map' end as miles_source",
        "rint(20 * ln(coalesce(metered, 1.3 * mapped + 0.3, 3) + 0.3)) / 20 as log_miles",
    ).selectExpr("*", "log_miles * log_miles as log_miles_squared")
    predictions = _DURATION_MODEL.predict(
        _fit_least_squares, 25, *_train_test_split(features, first_test_day)
    )
    return predictions.selectExpr(
        "id",
        "trip_duration_mins as actual_mins",
        f"round(least(greatest(exp(prediction), 1), 180), {_DECIMALS}) as predicted_mins",
    )


def predict_tips(
    trips: DataFrame, zones: DataFrame, first_test_day: dt.date | str
) -> DataFrame:
    """Train on trips before ``first_test_day`` and predict the probability of a recorded tip from that day on."""
    features = _with_zone_attributes(
        trips.filter("tip_amount is not null"), zones
    ).selectExpr(
        "*",
        "double(tip_amount > 0) as label",
        "hour(pickup_dt) as hour",
        "weekday(date(pickup_dt)) >= 5 as is_weekend",
        "if(fare_amount between 1 and 1000, floor(4 * ln(fare_amount)), null) as fare_band",
    )
    features = features.selectExpr("*", "nvl(fare_band / 4, 2.5) as log_fare")
    predictions = _TIP_MODEL.predict(
        _fit_logistic, 10, *_train_test_split(features, first_test_day)
    )
    return predictions.selectExpr(
        "id",
        "tip_amount > 0 as tipped",
        f"round(prediction, {_DECIMALS}) as tip_chance",
    )
