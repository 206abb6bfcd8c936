"""Training and scoring helpers for the linear models, which are stored as Spark ML pipelines."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.clock import to_micros
from touchline.operators.records import union_by_name

HOLDOUT_PERIOD = timedelta(days=14)
MICROS_PER_DAY = to_micros(timedelta(days=1))

_NUM_HASH_FEATURES = 64
_PRIOR_WEIGHT = 1e-3


def get_holdout_start(df: DataFrame, time_col: str) -> int:
    """Return the latest ``time_col`` value minus ``HOLDOUT_PERIOD``, in epoch microseconds."""
    return (df.agg(F.max(time_col)).first()[0] or 0) - to_micros(HOLDOUT_PERIOD)


def _fit_pipeline(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: Estimator,
) -> PipelineModel:
    # A weak prior on both labels keeps the fit well-defined when the training set is empty or has only one label value.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label",
        f"{_PRIOR_WEIGHT}D AS weight",
        *(f"0D AS {name}" for name in numeric_cols),
    )
    weighted = train_df.selectExpr(
        "double(label) AS label", "1D AS weight", *numeric_cols, *categorical_cols
    )
    hashers = [
        FeatureHasher(
            inputCols=[name], outputCol=f"_{name}", numFeatures=_NUM_HASH_FEATURES
        )
        for name in categorical_cols
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *(f"_{name}" for name in categorical_cols)],
        outputCol="features",
    )
    return Pipeline(stages=[*hashers, assembler, estimator]).fit(
        union_by_name(weighted, prior)
    )


def fit_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label`` on the given feature columns."""
    return _fit_pipeline(
        train_df,
        numeric_cols,
        categorical_cols,
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4),
    )


def fit_regression(train_df: DataFrame, numeric_cols: Sequence[str]) -> PipelineModel:
    """Fit a ridge regression of ``label`` on the given feature columns, in a single pass over the data."""
    return _fit_pipeline(
        train_df,
        numeric_cols,
        (),
        LinearRegression(weightCol="weight", regParam=0.001, solver="normal"),
    )


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
