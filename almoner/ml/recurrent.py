"""Pipeline stages for the LSTM language model, which reads the ``ids`` from a ``MissionEncoder``."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from almoner.ml.base import ParamsStage, WeightHistoryStage, param
from almoner.models import recurrent
from almoner.models.epochs import TrainingSchedule
from almoner.models.lstm import Lstm, LstmShape


class RecurrentModel(WeightHistoryStage, Model):
    """Outputs one row per token of each text, scoring the prediction of the next token."""

    sizes = param(
        "sizes", "the numbers of ids, of a word vector's dimensions and of units"
    )

    def lstm(self) -> Lstm:
        return Lstm.within(
            self.history[-1].astype(float), LstmShape(*self.value("sizes"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return recurrent.score(dataset, self.lstm())


class RecurrentEstimator(ParamsStage, Estimator):
    """Trains on the "train" split with next-token cross-entropy loss."""

    keyCols = param(
        "keyCols", "the columns that tell rows apart, and so decide their order"
    )
    nDimensions = param("nDimensions", "the length of a word vector")
    nUnits = param("nUnits", "the number of units that remember")
    schedule = param("schedule", "the epochs, batch size, seed and step size")

    def _fit(self, dataset: DataFrame) -> RecurrentModel:
        shape = LstmShape(
            dataset.schema["ids"].metadata["size"],
            self.value("nDimensions", recurrent.N_DIMENSIONS),
            self.value("nUnits", recurrent.N_UNITS),
        )
        key = struct(*self.value("keyCols")).alias("key")
        train_df = dataset.where("split = 'train'").select(key, "ids")
        model = RecurrentModel(sizes=list(shape))
        model.history = recurrent.train(
            train_df, shape, TrainingSchedule(**self.value("schedule"))
        )[None]
        return model
