"""Predict trip tips and durations with ridge regression.

All training trips are used, but similar ones are pre-aggregated before fitting. Categorical features
are hashed to a fixed dimension, so the normal equations don't grow with the number of zones.
"""

from abc import ABC, abstractmethod

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    stddev_pop,
    substring,
    weekday,
    zeroifnull,
)

from tripworks.functions.columns import ColumnOrName
from tripworks.models.facts import ROUTE_COLUMNS, trip_seconds
from tripworks.sources.scratch import cached

_NUM_HASHED_FEATURES = 1024
_SIMILARITY_TOLERANCE = 0.2

# Each category's coefficient is regularized as if it had this many extra trips with zero effect.
_PRIOR_TRIPS = 10


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic holdout set of 3/16 of the trips."""
    return substring("tripid", 1, 1).isin("0", "1", "2")


class TripRegression(ABC):
    """Base class for linear models that predict a single target from the trip fact table."""

    @abstractmethod
    def eligible(self) -> Column:
        """Return a predicate that selects the trips the model applies to."""

    @abstractmethod
    def actual(self) -> Column:
        """Return the target column with its output name."""

    @abstractmethod
    def _label(self) -> Column:
        """Return the target, transformed to be linear in the features and free of extreme outliers."""

    @abstractmethod
    def _prediction(self, estimate: Column) -> Column:
        """Convert a predicted label back to the target's original scale."""

    @abstractmethod
    def _numbers(self) -> dict[str, Column]:
        """Return the non-null numeric features: a log-scaled one first, then any derived from it."""

    @abstractmethod
    def _categories(self) -> dict[str, Column]:
        """Return the categorical features. Null values are ignored."""

    def train(self, trips: DataFrame, path: str) -> None:
        """Fit the model on eligible trips and save it to `path`, which must not exist yet."""
        with cached(self._examples(trips)) as examples:
            trip_count, label_stddev = examples.agg(
                F.sum("trips"), stddev_pop("label")
            ).first()
            if trip_count:
                stages = self._stages(penalty=_PRIOR_TRIPS * label_stddev / trip_count)
            else:
                stages = [
                    SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
                ]
            Pipeline(stages=stages).fit(examples).save(path)

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        """Load the model from `path` and add its prediction column to `trips`."""
        predictions = PipelineModel.load(path).transform(self._with_features(trips))
        return predictions.select(*trips.columns, self._prediction(col("prediction")))

    def _examples(self, trips: DataFrame) -> DataFrame:
        """Average trips into weighted examples, grouped by categorical features and numeric bin."""
        numeric_columns = list(self._numbers())
        return (
            self._with_features(trips)
            .withColumn("label", self._label())
            .groupBy(
                *self._categories(),
                floor(col(numeric_columns[0]) / _SIMILARITY_TOLERANCE).alias("bin"),
            )
            .agg(
                count("*").alias("trips"),
                *[avg(c).alias(c) for c in ("label", *numeric_columns)],
            )
        )

    def _stages(self, penalty: float) -> list:
        categorical_columns = list(self._categories())
        hasher = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, outputCol="hashed")
        return [
            hasher.setInputCols(categorical_columns).setCategoricalCols(
                categorical_columns
            ),
            VectorAssembler(
                inputCols=[*self._numbers(), "hashed"], outputCol="features"
            ),
            LinearRegression(
                regParam=penalty, standardization=False, weightCol="trips"
            ),
        ]

    def _with_features(self, trips: DataFrame) -> DataFrame:
        return trips.withColumns({**self._numbers(), **self._categories()})


class TipModel(TripRegression):
    """Predicts the tip on a card payment, modelled as a fraction of the bill."""

    MAX_FARE = 500
    MAX_SURCHARGES = 100
    MAX_RATE = 0.5
    SURCHARGES = ("extra", "mta_tax", "tolls_amount", "improvement_surcharge")

    def eligible(self) -> Column:
        fare = col("fare_amount")
        is_card_payment = col("payment_type_description") == "Credit card"
        return (
            is_card_payment
            & (fare > 0)
            & (fare <= self.MAX_FARE)
            & (self.actual() >= 0)
        )

    def actual(self) -> Column:
        return col("tip_amount")

    def _label(self) -> Column:
        return _clamp(self.actual().cast("double") / self._bill(), 0, self.MAX_RATE)

    def _prediction(self, estimate: Column) -> Column:
        return (_clamp(estimate, 0, self.MAX_RATE) * self._bill()).alias(
            "predicted_tip"
        )

    def _numbers(self) -> dict[str, Column]:
        return {"log_bill": log(self._bill())}

    def _categories(self) -> dict[str, Column]:
        raw_features = {
            name: col(name) for name in ("service_type", "ratecodeid", "pickup_borough")
        }
        return {**raw_features, "hour": hour("pickup_datetime")}

    def _bill(self) -> Column:
        surcharges = sum(zeroifnull(name).cast("double") for name in self.SURCHARGES)
        return col("fare_amount").cast("double") + _clamp(
            surcharges, 0, self.MAX_SURCHARGES
        )


class DurationModel(TripRegression):
    """Predicts trip duration in seconds from a cubic in log distance, zones and pickup time."""

    SECONDS = (60, 10_800)
    PLAUSIBLE_MILES = (0.1, 60)

    def eligible(self) -> Column:
        return (col("trip_distance") > 0) & trip_seconds().between(*self.SECONDS)

    def actual(self) -> Column:
        return trip_seconds().alias("actual_seconds")

    def _label(self) -> Column:
        return log(trip_seconds())

    def _prediction(self, estimate: Column) -> Column:
        return _clamp(exp(estimate), *self.SECONDS).alias("predicted_seconds")

    def _numbers(self) -> dict[str, Column]:
        log_miles = log(
            _clamp(col("trip_distance").cast("double"), *self.PLAUSIBLE_MILES)
        )
        return {f"log_miles_{power}": F.pow(log_miles, power) for power in (1, 2, 3)}

    def _categories(self) -> dict[str, Column]:
        raw_columns = (
            "service_type",
            *ROUTE_COLUMNS,
            "pickup_borough",
            "dropoff_borough",
        )
        time_features = {
            "hour": hour("pickup_datetime"),
            "weekday": weekday("pickup_datetime"),
        }
        return {**{name: col(name) for name in raw_columns}, **time_features}


def _clamp(value: ColumnOrName, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
