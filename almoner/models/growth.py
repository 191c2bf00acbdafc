"""Predict an organization's growth next year from its financial ratios this year."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from almoner.models.least_squares import LinearModel
from almoner.operators import features
from almoner.operators.features import GROWTH_MEASURES, RATIO_DENOMINATORS
from almoner.reporting import report
from almoner.session import map_concurrently

PANEL_COLUMNS = tuple(
    dict.fromkeys([*features.ratio_inputs(RATIO_DENOMINATORS), *GROWTH_MEASURES])
)
INPUTS = tuple(f"{numerator}_ratio" for numerator in RATIO_DENOMINATORS)

_L2_PENALTY = 0.01
_TOLERANCE = 1e-5
_UNLIMITED_STEPS = 2**31 - 1


def build_examples(panel: DataFrame) -> DataFrame:
    """Build ratio features and next-year growth labels for each organization-year."""
    return features.with_ratios(features.with_growth(panel)).drop(*PANEL_COLUMNS)


def is_test(examples: DataFrame) -> Column:
    """Return a predicate that matches rows from the latest tax year in ``examples``."""
    return col("tax_year") == examples.agg(F.max("tax_year")).first()[0]


def fit(examples: DataFrame) -> dict[str, LinearModel]:
    """Fit one robust linear regression per growth measure. Without examples, all predict 0.

    An amount that goes unreported or changes sign produces growth about 100 times the typical
    value. Huber loss keeps these outliers in the training data without letting them dominate.
    """
    if examples.isEmpty():
        return dict.fromkeys(
            GROWTH_MEASURES, LinearModel(INPUTS, (0.0,) * len(INPUTS), 0.0)
        )
    features_df = examples.withColumn("features", array_to_vector(array(*INPUTS)))

    def fit_measure(measure: str) -> LinearModel:
        model = LinearRegression(
            labelCol=f"{measure}_growth",
            loss="huber",
            regParam=_L2_PENALTY,
            tol=_TOLERANCE,
            maxIter=_UNLIMITED_STEPS,
        ).fit(features_df)
        report(
            "converged",
            model=f"growth of {measure}",
            n_steps=model.summary.totalIterations,
        )
        return LinearModel(
            INPUTS, tuple(model.coefficients.toArray().tolist()), model.intercept
        )

    models = map_concurrently(examples.sparkSession, fit_measure, GROWTH_MEASURES)
    return dict(zip(GROWTH_MEASURES, models))
