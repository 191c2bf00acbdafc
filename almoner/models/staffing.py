"""Predict an organization's log employee count from its financials and mission text."""

from collections.abc import Mapping
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from almoner.catalog import (
    AMOUNT_COLUMNS,
    OFFICER_COLUMNS,
    VALUE_COLUMNS,
    field_names_by_kind,
)
from almoner.models.least_squares import LinearModel, Moments
from almoner.models.word_model import WordModel
from almoner.models.word_regression import fit_ridges
from almoner.operators.panel import deduplicate_by_ein
from almoner.operators.sampling import assign_splits, random_year_priority
from almoner.operators.tallies import ObservedCounts
from almoner.operators.vocabulary import Encoder
from almoner.reporting import report
from almoner.session import run_concurrently

LABEL = "n_employees"
NUMERIC_INPUTS = tuple(
    name
    for name in VALUE_COLUMNS
    if name not in (*field_names_by_kind("str"), "tax_year", LABEL)
)

# Log scale, equivalent to 7 to 1,095 employees. A third of all organizations have no staff.
LABEL_RANGE = (2.0, 7.0)
VALIDATION_SHARE = Fraction(1, 5)

N_IDS = 5_000
SEQUENCE_LENGTH = 100

# Ridge penalty grids. The first value is used when the validation split is empty.
_NUMERIC_PENALTIES = (1e-2, 1e-4, 1e-1)
_TEXT_PENALTIES = (2e-2, 2e-3)
_RESIDUAL_PENALTIES = (2e-1, 2e-2)

# An amount of 0 usually means "not reported" rather than a small amount, so each amount's sign
# is a separate feature. Officer pay is the only amount that is not already log-scaled.
_ENGINEERED_INPUTS = (
    *(name for name in NUMERIC_INPUTS if name not in OFFICER_COLUMNS),
    *(f"signum({name}) * log1p(abs({name}))" for name in OFFICER_COLUMNS),
    *(
        f"signum({name})"
        for name in (*AMOUNT_COLUMNS, *OFFICER_COLUMNS)
        if name != LABEL
    ),
)


class _Trial(NamedTuple):
    model: str
    target: str
    penalty: float


class CandidateModels(NamedTuple):
    """Ridge models on numeric features, on text, and on text for the numeric model's residuals."""

    numeric: LinearModel
    text: WordModel
    residual: WordModel

    def predictions(self) -> dict[str, Column]:
        numeric = self.numeric.predict()
        combined = numeric + self.residual.predict()
        return {"numeric": numeric, "text": self.text.predict(), "combined": combined}


def build_examples(
    scaled: DataFrame, label_range: tuple[float, float] = LABEL_RANGE
) -> DataFrame:
    """Sample one year per organization with a label in ``label_range`` and assign a ``split``.

    The EIN is the key and never a feature. Retained and filtered rows are counted in the same pass.
    """
    counts = ObservedCounts("rows within the employee range")
    in_range_df = counts.where(
        scaled.drop("organization_name"), col(LABEL).between(*label_range)
    )
    examples = assign_splits(
        deduplicate_by_ein(in_range_df, random_year_priority()), VALIDATION_SHARE
    )
    counts.report()
    return with_numeric_inputs(examples, "ein", "split")


def with_numeric_inputs(scaled: DataFrame, *keys: str) -> DataFrame:
    """Select the keys, label, mission and numeric features (as doubles, with nulls set to 0)."""
    feature_exprs = [
        f"coalesce(double({name}), 0D) AS {name}" for name in NUMERIC_INPUTS
    ]
    return scaled.selectExpr(*keys, LABEL, "mission", *feature_exprs)


def fit_baseline(examples: DataFrame) -> LinearModel:
    """Fit ordinary least squares on the numeric features of the train and validation splits."""
    return Moments.measure(
        examples.where("split != 'test'"), NUMERIC_INPUTS, [LABEL]
    ).fit(LABEL)


def fit_candidate_models(
    examples: DataFrame, n_ids: int = N_IDS, length: int = SEQUENCE_LENGTH
) -> CandidateModels:
    """Fit each model on the train split, tuning its penalty on the validation split."""
    spark = examples.sparkSession
    train_df = examples.where("split = 'train'")
    val_df = examples.where("split = 'validation'")
    numeric_model, encoder = run_concurrently(
        spark,
        lambda: _fit_numeric_model(train_df, val_df),
        lambda: Encoder.fit(examples.where("split != 'test'"), n_ids, length),
    )

    targets = (LABEL, (col(LABEL) - numeric_model.predict()).alias("residual"))
    trials = [_Trial("text", LABEL, penalty) for penalty in _TEXT_PENALTIES]
    trials += [
        _Trial("combined", "residual", penalty) for penalty in _RESIDUAL_PENALTIES
    ]
    specs = [(trial.target, trial.penalty) for trial in trials]
    models = dict(
        zip(trials, fit_ridges(train_df.select("mission", *targets), encoder, specs))
    )
    best_text, best_combined = _select_best_trials(
        val_df.select(encoder.word_ids().alias("ids"), *targets),
        {trial: model.predict(col("ids")) for trial, model in models.items()},
    )
    return CandidateModels(numeric_model, models[best_text], models[best_combined])


def _fit_numeric_model(train_df: DataFrame, validation: DataFrame) -> LinearModel:
    moments = Moments.measure(train_df, _ENGINEERED_INPUTS, [LABEL])
    models = {
        _Trial("numeric", LABEL, l2): moments.fit(LABEL, l2)
        for l2 in _NUMERIC_PENALTIES
    }
    (best,) = _select_best_trials(
        validation, {trial: m.predict() for trial, m in models.items()}
    )
    return models[best]


def _select_best_trials(
    validation: DataFrame, predictions: Mapping[_Trial, Column]
) -> list[_Trial]:
    """Each model's trial with the least validation error, which is reported."""
    errors = array(*(pred - col(trial.target) for trial, pred in predictions.items()))
    mse_df = (
        validation.select(posexplode(errors).alias("number", "miss"))
        .groupBy("number")
        .agg(expr("avg(miss * miss)"))
    )
    trials = list(predictions)
    trial_mse = {trials[index]: mse for index, mse in mse_df.collect()}
    best_trials = [
        min(model_trials, key=lambda trial: trial_mse.get(trial, 0.0))
        for _, model_trials in groupby(trials, key=lambda trial: trial.model)
    ]
    for trial in best_trials:
        report(
            "validation error",
            model=trial.model,
            penalty=trial.penalty,
            mse=trial_mse.get(trial),
        )
    return best_trials
