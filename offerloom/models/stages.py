"""Save and load the stages of an MLlib pipeline concurrently.

Each stage needs a few small Spark jobs, which MLlib runs sequentially. The directory layout
matches MLlib's, so the output is also readable by ``PipelineModel.load``.
"""

from __future__ import annotations

import json
import time
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from offerloom.session import run_concurrently
from offerloom.stores.folder import Folder


def save_stages(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Write ``model`` to a new directory at ``path``."""
    uids = [stage.uid for stage in model.stages]
    metadata = {
        "class": "org.apache.spark.ml.PipelineModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": model.uid,
        "paramMap": {"stageUids": uids},
        "defaultParamMap": {},
    }
    stages_with_paths = zip(model.stages, _stage_paths(path, uids))
    run_concurrently(
        spark, [partial(stage.save, dest) for stage, dest in stages_with_paths]
    )
    Folder(spark, f"{path}/metadata").write_note("part-00000", json.dumps(metadata))


def read_stages(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline written to ``path`` by MLlib or ``save_stages``."""
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    load_stage = DefaultParamsReader.loadParamsInstance
    reads = [
        partial(load_stage, stage_path, spark)
        for stage_path in _stage_paths(path, uids)
    ]
    return PipelineModel(run_concurrently(spark, reads))


def _stage_paths(path: str, uids: list[str]) -> list[str]:
    return [
        PipelineSharedReadWrite.getStagePath(uid, index, len(uids), f"{path}/stages")
        for index, uid in enumerate(uids)
    ]
