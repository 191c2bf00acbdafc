"""Pipeline stages for the staff size and growth linear models."""

from dataclasses import astuple

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import DataFrame

from almoner.catalog import PERCENTAGE_COLUMNS
from almoner.ml.base import ParamsStage, param
from almoner.ml.features import FeatureScaler, FinancialRatios
from almoner.models import growth, staffing
from almoner.models.least_squares import LinearModel
from almoner.models.word_model import WordModel
from almoner.operators.features import GROWTH_MEASURES, with_growth
from almoner.operators.panel import KEY
from almoner.operators.vocabulary import Encoder
from almoner.storage import working_copy


class StaffRegressionModel(ParamsStage, Model, HasPredictionCol):
    """Predicts log staff size from scaled features and mission text. Null percentages become 0."""

    numeric = param(
        "numeric", "the inputs, weights and intercept of the model on figures"
    )
    words = param(
        "words", "the encoder, weights and intercept of the model on what that leaves"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder_args, *coefficients = self.value("words")
        numeric_model = LinearModel(*self.value("numeric"))
        word_model = WordModel(Encoder(*encoder_args), *coefficients)
        filled_df = dataset.fillna(0.0, PERCENTAGE_COLUMNS)
        return filled_df.withColumn(
            self.getPredictionCol(), numeric_model.predict() + word_model.predict()
        )


class StaffRegression(ParamsStage, Estimator, HasPredictionCol):
    """Samples and splits examples from a scaled panel, and fits the combined ridge regression."""

    labelRange = param(
        "labelRange", "the lowest and highest ln(1 + employees) to learn from"
    )
    length = param("length", "the number of words read of each mission")
    nIds = param("nIds", "the size of the vocabulary")

    def _fit(self, dataset: DataFrame) -> StaffRegressionModel:
        examples = staffing.build_examples(
            dataset, self.value("labelRange", staffing.LABEL_RANGE)
        )
        encoder_sizes = self.value("nIds", staffing.N_IDS), self.value(
            "length", staffing.SEQUENCE_LENGTH
        )
        models = staffing.fit_candidate_models(examples, *encoder_sizes)
        model_params = {
            "numeric": astuple(models.numeric),
            "words": astuple(models.residual),
        }
        return self._copyValues(StaffRegressionModel(**model_params))


class GrowthRegressionModel(ParamsStage, Model):
    """Adds a ``<measure>_prediction`` column for each growth measure, based on financial ratios."""

    models = param("models", "the inputs, weights and intercept for each measure")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        models = self.value("models")
        return dataset.withColumns(
            {
                f"{name}_prediction": LinearModel(*models[name]).predict()
                for name in models
            }
        )


class GrowthRegression(ParamsStage, Estimator):
    """Fits growth models on a panel with ratios, holding out the latest year with next-year data."""

    def _fit(self, dataset: DataFrame) -> GrowthRegressionModel:
        input_df = dataset.selectExpr(*KEY, *GROWTH_MEASURES, *growth.INPUTS)
        with working_copy(with_growth(input_df)) as examples:
            models = growth.fit(examples.where(~growth.is_test(examples)))
        return GrowthRegressionModel(
            models={name: astuple(model) for name, model in models.items()}
        )


def staff_pipeline(**settings: object) -> Pipeline:
    """Build a pipeline that outputs a log staff size ``prediction`` from unscaled panel columns."""
    return Pipeline(stages=[FeatureScaler(), StaffRegression(**settings)])


def growth_pipeline() -> Pipeline:
    """Build a pipeline that predicts next year's growth from unscaled panel columns."""
    return Pipeline(stages=[FinancialRatios(), GrowthRegression()])
