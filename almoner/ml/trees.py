"""Gradient-boosted regression trees on numeric features, mission text features, or both.

A word split can sit below a numeric split, so the trees capture interactions between the two.
Splits depend only on the rank order of numeric values, so feature outliers do not cause extreme
predictions. Training runs entirely in the JVM: each tree level aggregates histograms over all
training rows. Only the candidate split thresholds come from a sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from almoner.functions.text import leading_words
from almoner.ml.base import ParamsStage, param
from almoner.operators.vocabulary import Encoder
from almoner.storage import working_copy


class NumericAssembler(ParamsStage, Transformer, HasInputCols, HasOutputCol):
    """Assembles numeric columns into a feature vector, replacing nulls with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_exprs = [f"zeroifnull(double({name}))" for name in self.getInputCols()]
        vector = array_to_vector(expr(f"array({', '.join(value_exprs)})"))
        # Declare the vector size so that downstream stages need not read a row to infer it.
        metadata = {"ml_attr": {"num_attrs": len(value_exprs)}}
        return dataset.select("*", vector.alias(self.getOutputCol(), metadata=metadata))


class TruncatingTokenizer(ParamsStage, Transformer, HasInputCol, HasOutputCol):
    """Tokenizes text into its first ``length`` normalized words. Null text yields no tokens."""

    length = param("length", "the number of words read of each text")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = leading_words(self.getInputCol(), self.value("length"))
        return dataset.withColumn(self.getOutputCol(), words)


class ConstantModel(ParamsStage, Transformer, HasPredictionCol):
    """Predicts the same constant for every row."""

    constant = param("constant", "the prediction")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), lit(self.value("constant")))


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree is fitted to the residuals and scaled by ``rate``."""

    n_trees: int = 20
    depth: int = 3
    rate: float = 0.1
    min_leaf_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.depth, self.min_leaf_rows) < 1
            or not 0 < self.rate <= 1
        ):
            raise ValueError(
                "boosting needs a tree, a level, a row per leaf and a rate up to 1"
            )

    def learner(self, label_col: str) -> GBTRegressor:
        return GBTRegressor(
            labelCol=label_col,
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted pipeline and each feature's kind and name. Without features, it has no trees."""

    pipeline: PipelineModel
    inputs: Sequence[tuple[str, str]] = ()

    def importances(self) -> list[tuple[str, str, float]]:
        """Return the kind, name and normalized gain importance of each feature used in a split."""
        if not self.inputs:
            return []
        scores = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return [
            (*feature, score) for feature, score in zip(self.inputs, scores) if score
        ]

    def errors_by_tree(self, df: DataFrame) -> list[float]:
        """Return the MSE after each tree, computed in one scan. Empty input gives an empty list."""
        if not self.inputs or df.isEmpty():
            return []
        *feature_stages, gbt_model = self.pipeline.stages
        features_df = PipelineModel(feature_stages).transform(df)
        return list(gbt_model.evaluateEachIteration(features_df, "squared"))


def fit_trees(
    train_df: DataFrame,
    label_col: str,
    params: BoostingParams,
    *,
    numbers: Sequence[str] = (),
    encoder: Encoder | None = None,
) -> TreeEnsemble:
    """Fit boosted trees on the ``numbers`` columns and the mission's words known to ``encoder``.

    Rows with a null label are dropped. The model predicts the mean label if there are no
    features, and 0 if there are no labelled rows.
    """
    labelled_df = train_df.where(col(label_col).isNotNull())
    tokens = encoder.tokens if encoder else ()
    inputs = [
        *(("figure", name) for name in numbers),
        *(("word", token) for token in tokens),
    ]
    if not inputs or labelled_df.isEmpty():
        (mean,) = labelled_df.agg(avg(label_col)).first()
        return TreeEnsemble(PipelineModel([ConstantModel(constant=float(mean or 0))]))

    feature_stages = _build_feature_stages(numbers, encoder)
    features_df = (
        PipelineModel(feature_stages)
        .transform(labelled_df)
        .select("features", label_col)
    )
    with working_copy(features_df) as materialized_df:
        gbt_model = params.learner(label_col).fit(materialized_df)
    return TreeEnsemble(PipelineModel([*feature_stages, gbt_model]), inputs)


def _build_feature_stages(
    numbers: Sequence[str], encoder: Encoder | None
) -> list[Transformer]:
    """Build the stages that produce ``features``: numeric columns, then a binary bag of words."""
    stages, vector_cols = [], []
    if numbers:
        stages += [NumericAssembler(inputCols=list(numbers), outputCol="figures")]
        vector_cols += ["figures"]
    if encoder and encoder.tokens:
        stages += [
            TruncatingTokenizer(
                inputCol="mission", outputCol="words", length=encoder.length
            ),
            CountVectorizerModel.from_vocabulary(
                encoder.tokens, "words", "has_word", binary=True
            ),
        ]
        vector_cols += ["has_word"]
    return [*stages, VectorAssembler(inputCols=vector_cols, outputCol="features")]
