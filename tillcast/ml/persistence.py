"""Persistence for stages with state beyond their params. MLlib's default writer supports only JSON, not tables."""

from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession

from tillcast.sources import files


def param(name: str, doc: str, converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class SavedStage(Params, MLWritable, MLReadable):
    """Base class for persistable stages that take params as keyword arguments. The saved folder is self-contained."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def setParams(self, **params: Any) -> "SavedStage":
        return self._set(**params)

    def write(self) -> "StageWriter":
        return StageWriter(self)

    @classmethod
    def read(cls) -> "StageReader":
        return StageReader(cls)

    def save_state(self, spark: SparkSession, folder: str) -> None:
        """Save any state that is not stored in params."""

    def load_state(self, spark: SparkSession, folder: str) -> None:
        """Restore the state written by `save_state`. Tables are read in place, not copied."""


class StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        if files.exists(self.sparkSession, path):
            raise FileExistsError(f"{path} exists; save the stage in a new folder")
        # Write the metadata last so that a partially saved stage cannot be loaded.
        self.instance.save_state(self.sparkSession, f"{path}/state")
        super().saveImpl(path)


class StageReader(DefaultParamsReader):
    def load(self, path: str) -> SavedStage:
        stage = super().load(path)
        stage.load_state(self.sparkSession, f"{path}/state")
        return stage
