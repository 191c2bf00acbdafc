"""Pipeline stages that transform panel columns into model features."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide, zeroifnull, zip_with

from almoner.functions.literals import nested_lit
from almoner.ml.base import ParamsStage, param
from almoner.operators import features
from almoner.operators.vocabulary import Encoder


class FeatureScaler(ParamsStage, Transformer):
    """Scales panel columns in place. Each EIN's founding year is reconciled across the input rows."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.scale_features(dataset)


class FinancialRatios(ParamsStage, Transformer):
    """Adds the ratios of a panel's unscaled amounts to their totals."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.with_ratios(dataset)


class StandardizerModel(ParamsStage, Model, HasInputCols, HasOutputCol):
    """Assembles columns into an array of z-scores. Nulls are filled with 0 before scaling."""

    moments = param("moments", "the mean and the deviation of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = expr(f"array({', '.join(_fill_null_exprs(self.getInputCols()))})")
        z_scores = zip_with(
            values,
            nested_lit(self.value("moments"), "array<array<double>>"),
            lambda value, moments: zeroifnull(
                try_divide(value - moments[0], moments[1])
            ),
        )
        metadata = {"size": len(self.getInputCols())}
        return dataset.select(
            "*", z_scores.alias(self.getOutputCol(), metadata=metadata)
        )


class Standardizer(ParamsStage, Estimator, HasInputCols, HasOutputCol):
    """Computes means and population standard deviations. Constant columns are scaled to 0."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        moments = features.compute_mean_and_stddev(
            dataset, _fill_null_exprs(self.getInputCols())
        )
        return self._copyValues(StandardizerModel(moments=list(map(list, moments))))


class MissionEncoderModel(ParamsStage, Model, HasInputCol, HasOutputCol):
    """Encodes text as a padded array of token ids."""

    length = param("length", "the number of ids per text")
    tokens = param("tokens", "the known words, commonest first")

    def encoder(self) -> Encoder:
        return Encoder(tuple(self.value("tokens")), self.value("length"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder = self.encoder()
        ids = encoder.encode(self.getInputCol())
        return dataset.select(
            "*", ids.alias(self.getOutputCol(), metadata={"size": encoder.n_ids})
        )


class MissionEncoder(ParamsStage, Estimator, HasInputCol, HasOutputCol):
    """Fits a vocabulary on a text column."""

    length = param("length", "the number of ids per text")
    nIds = param("nIds", "the size of the vocabulary, with padding and the unknown id")

    def _fit(self, dataset: DataFrame) -> MissionEncoderModel:
        encoder = Encoder.fit(
            dataset, self.value("nIds"), self.value("length"), self.getInputCol()
        )
        return self._copyValues(MissionEncoderModel(tokens=list(encoder.tokens)))


def _fill_null_exprs(columns: list[str]) -> list[str]:
    return [f"coalesce(double({name}), 0D)" for name in columns]
