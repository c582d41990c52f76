"""Linear models: fitted with MLlib, saved as plain coefficients, scored as a column expression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.sources.store import TableStore


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. Without weights it predicts a constant."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def exponential(self) -> Column:
        """Return ``exp`` of the linear predictor, clipped to stay finite and positive."""
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        predictor = " + ".join((f"{self.intercept!r}D", *terms))
        return F.expr(f"exp(greatest(-30, least(30, {predictor})))")

    def probability(self) -> Column:
        """Return the sigmoid of the linear predictor, strictly between 0 and 1."""
        odds = self.exponential()
        return odds / (1 + odds)


def log_scale(amount: Column | str) -> Column:
    """Return ``ln(1 + amount)``, zeroing nulls and negatives and capping outliers for stable fits."""
    return F.log1p(F.least(F.greatest(amount, F.lit(0)), F.lit(1e15)))


def _fit(
    estimator, df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(df).select(
        "features", label.cast("double").alias("label")
    )
    model = estimator.fit(examples)
    # MLlib merges partial sums in nondeterministic order; round off the floating-point noise.
    weights = (round(float(weight), 6) for weight in model.coefficients.toArray())
    return LinearModel(round(model.intercept, 6), dict(zip(features, weights)))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float = 30.0
) -> LinearModel:
    """Fit a ridge logistic regression, or the smoothed base rate for single-class or empty input.

    ``penalty`` is relative to the summed loss, not the mean, so its effect shrinks with more data.
    """
    total, positives = df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, total):
        return LinearModel(log((positives + 1) / (total - positives + 1)))
    estimator = LogisticRegression(family="binomial", regParam=penalty / total)
    return _fit(estimator, df, features, label)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column, penalty: float
) -> LinearModel:
    """Fit a ridge regression with ``penalty`` / row count. A constant label is predicted as is."""
    total, min_label, max_label = df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    estimator = LinearRegression(solver="normal", regParam=penalty / total)
    return _fit(estimator, df, features, label)


def save_models(spark: SparkSession, location: str, **models: LinearModel) -> None:
    """Atomically replace the models at ``location``."""
    TableStore(spark, location).commit(
        models={name: asdict(m) for name, m in models.items()}
    )


def load_models(spark: SparkSession, location: str) -> dict[str, LinearModel]:
    """Load the latest models saved at ``location``, keyed by name."""
    saved = TableStore(spark, location).notes.get("models")
    if saved is None:
        raise PlaytallyError(f"No model is saved at {location}")
    return {name: LinearModel(**model) for name, model in saved.items()}
