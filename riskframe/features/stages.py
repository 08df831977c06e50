"""Parameter and persistence support for using the library's estimators and models as MLlib pipeline stages.

A stage stores its configuration in ``Param``s, so that ``copy``, parameter grids and ``explainParams`` work. Params
are saved in MLlib's metadata format, with the fitted state alongside and tables as Parquet. ``Pipeline`` and
``PipelineModel`` can therefore save and load the stage without collecting any fitted table to the driver.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import asdict, fields
from typing import Any, NoReturn

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from riskframe.settings import FeatureSettings, merged
from riskframe.sources.storage import exists, read_document, write_text

METADATA_FILE = "metadata/part-00000"


def _as_saved(value: Any) -> Any:
    return json.loads(json.dumps(value))


def declare_param(
    name: str, doc: str, converter: Callable[[Any], Any] = _as_saved
) -> Param:
    """Declare a class-level ``Param`` that is copied to each instance. By default it accepts any JSON value."""
    return Param(Params._dummy(), name, doc, converter)


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a completely saved stage."""
    return exists(spark, f"{folder}/{METADATA_FILE}")


class Stage(Params, MLReadable, MLWritable):
    """Mixin that adds ``save`` and ``load``. Stages with fitted state override ``write_state`` and ``read_state``."""

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _StageReader(cls)

    def write_state(self, spark: SparkSession, folder: str) -> None:
        """Write any state that is not stored in the stage's parameters."""

    @classmethod
    def read_state(cls, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Read the state written by ``write_state`` and return it as constructor keyword arguments."""
        return {}


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def overwrite(self) -> NoReturn:
        raise NotImplementedError(
            "a saved stage is never deleted; save into a new folder"
        )

    def saveImpl(self, path: str) -> None:
        spark, stage = self.sparkSession, self.stage
        if is_saved(spark, path):
            raise FileExistsError(f"{path} already holds a stage")
        stage.write_state(spark, path)
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        # Write the metadata last, since it serves as the commit marker.
        write_text(spark, f"{path}/{METADATA_FILE}", json.dumps(metadata))


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        metadata = read_document(self.sparkSession, f"{path}/{METADATA_FILE}")
        if (
            metadata is None
            or metadata["class"].rpartition(".")[2] != self.kind.__name__
        ):
            raise FileNotFoundError(f"no complete {self.kind.__name__} in {path}")
        stage = self.kind(**self.kind.read_state(self.sparkSession, path))
        return stage._resetUid(metadata["uid"])._set(**metadata["paramMap"])


class HasFeatureSettings(Params):
    """Mixin that exposes each ``FeatureSettings`` field as a ``Param`` of the same name."""

    @property
    def settings(self) -> FeatureSettings:
        """The current parameter values as ``FeatureSettings``. Assigning to this property sets them all."""
        return merged(
            FeatureSettings(),
            {
                field.name: self.getOrDefault(field.name)
                for field in fields(FeatureSettings)
            },
        )

    @settings.setter
    def settings(self, settings: FeatureSettings) -> None:
        self._set(**asdict(settings))


for _field in fields(FeatureSettings):
    setattr(
        HasFeatureSettings,
        _field.name,
        declare_param(_field.name, f"the feature setting of this name: {_field.type}"),
    )
