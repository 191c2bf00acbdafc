"""Base classes and persistence helpers for pipeline stages."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class ParamsStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores its settings and fitted values as Params, passed as keyword arguments.

    Spark saves Params as JSON, so values must be plain numbers, strings, lists or dicts.
    """

    def __init__(self, **kwargs: Any) -> None:
        super().__init__()
        self._set(**kwargs)

    def value(self, name: str, default: Any = None) -> Any:
        return self.getOrDefault(name) if self.isDefined(name) else default


class WeightHistoryStage(ParamsStage):
    """A stage that also stores a ``history`` array with one row of weights per retained epoch."""

    history: np.ndarray

    def write(self) -> "_WeightsWriter":
        return _WeightsWriter(self)

    @classmethod
    def read(cls) -> "_WeightsReader":
        return _WeightsReader(cls)


class _WeightsWriter(DefaultParamsWriter):
    """Saves the weights as Parquet alongside the Params, since they are too large for JSON."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        serialized_weights = [
            weights.astype("<f4").tobytes() for weights in self.instance.history
        ]
        table = pa.table(
            {"epoch": range(len(serialized_weights)), "weights": serialized_weights}
        )
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/data")


class _WeightsReader(DefaultParamsReader):
    def load(self, path: str) -> WeightHistoryStage:
        model = super().load(path)
        table = (
            self.sparkSession.read.parquet(f"{path}/data").toArrow().sort_by("epoch")
        )
        model.history = np.array(
            [np.frombuffer(blob, "<f4") for blob in table["weights"].to_pylist()]
        )
        return model
