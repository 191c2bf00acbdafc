"""Pipeline stages for single-hidden-layer networks on numeric features, mission text, or both."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import element_at, expr, struct

from almoner.ml.base import ParamsStage, WeightHistoryStage, param
from almoner.ml.features import MissionEncoder, Standardizer
from almoner.models.epochs import TrainingSchedule
from almoner.models.layers import NetworkShape
from almoner.models.network import Network, train

N_HIDDEN = 256


class _NetworkStage(ParamsStage, HasPredictionCol):
    numbersCol = param(
        "numbersCol", "the output of a Standardizer, if figures are an input"
    )
    idsCol = param("idsCol", "the output of a MissionEncoder, if text is an input")

    def _inputs(self) -> list[Column]:
        dtypes = {"numbersCol": "array<float>", "idsCol": "array<int>"}
        return [
            expr(self.value(name, "array()")).cast(dtype)
            for name, dtype in dtypes.items()
        ]


class NetworkModel(_NetworkStage, WeightHistoryStage, Model):
    """Adds the prediction column and ``epoch_predictions``, with one value per retained epoch."""

    shape = param("shape", "the sizes of the layers")

    def final(self) -> "NetworkModel":
        """Return a copy with only the final epoch's weights, which is all that serving needs."""
        model = self.copy()
        model.history = self.history[-1:]
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = Network(NetworkShape(**self.value("shape")), self.history)
        epoch_predictions = network.estimates(dataset.sparkSession, *self._inputs())
        final_prediction = element_at("epoch_predictions", -1)
        return dataset.withColumn("epoch_predictions", epoch_predictions).withColumn(
            self.getPredictionCol(), final_prediction
        )


class NetworkEstimator(_NetworkStage, Estimator, HasLabelCol):
    """Trains on the "train" split, with cross-entropy loss for classifiers, else squared error."""

    isClassifier = param("isClassifier", "whether the label is a flag")
    keyCols = param(
        "keyCols", "the columns that tell rows apart, and so decide their order"
    )
    nDimensions = param("nDimensions", "the length of a word vector")
    nHidden = param("nHidden", "the number of rectified hidden units")
    schedule = param("schedule", "the epochs, batch size, dropout, seed and step size")

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        def get_input_size(column: str | None) -> int:
            return dataset.schema[column].metadata["size"] if column else 0

        shape = NetworkShape(
            get_input_size(self.value("numbersCol")),
            get_input_size(self.value("idsCol")),
            self.value("nDimensions", 0),
            self.value("nHidden", N_HIDDEN),
            self.value("isClassifier", False),
        )
        columns = [struct(*self.value("keyCols")), *self._inputs(), self.getLabelCol()]
        selected_df = dataset.where("split = 'train'").select(columns)
        train_df = selected_df.toDF("key", "numbers", "ids", "label")
        model = self._copyValues(NetworkModel(shape=asdict(shape)))
        model.history = train(
            train_df, shape, TrainingSchedule(**self.value("schedule"))
        ).history
        return model


def build_network_pipeline(
    schedule: TrainingSchedule,
    *,
    numbers: Sequence[str] = (),
    words: tuple[int, int, int] | None = None,
    **estimator_params: object,
) -> Pipeline:
    """Build a pipeline that prepares the numeric and text features and trains a network.

    ``numbers`` lists the columns to standardize. ``words`` is (vocabulary size, sequence length,
    embedding dimension) and enables encoding of the mission text. ``estimator_params`` are passed
    to ``NetworkEstimator``.
    """
    stages = []
    if numbers:
        stages += [Standardizer(inputCols=list(numbers), outputCol="numbers")]
        estimator_params |= {"numbersCol": "numbers"}
    if words:
        vocab_size, sequence_length, embedding_dim = words
        stages += [
            MissionEncoder(
                inputCol="mission",
                outputCol="ids",
                nIds=vocab_size,
                length=sequence_length,
            )
        ]
        estimator_params |= {"idsCol": "ids", "nDimensions": embedding_dim}
    return Pipeline(
        stages=[
            *stages,
            NetworkEstimator(schedule=asdict(schedule), **estimator_params),
        ]
    )


def get_final_epoch_model(pipeline_model: PipelineModel) -> PipelineModel:
    """Return a fitted network pipeline with only the final epoch's weights."""
    *feature_stages, network = pipeline_model.stages
    return PipelineModel([*feature_stages, network.final()])
