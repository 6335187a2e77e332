"""Saved models keyed by their training input, so scoring jobs load instead of refitting.

A model is saved under ``<work folder>/models/<name>-<key>``, where the key hashes the
input folder, the size and modification time of its files, the parameters and
PIPELINE_VERSION. A job loads a committed model with that key, or fits, saves and then loads it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from topicflow.session import path_committed, work_dir

# Raise this with every change to parsing, cleaning, labels or features, so that no model of the older code is loaded.
PIPELINE_VERSION = 2


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of the files under ``paths`` (from the file system, not the data)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def model_path(spark: SparkSession, name: str, inputs: list[str], params: dict) -> str:
    key = hashlib.sha256(
        (f"{PIPELINE_VERSION}|" + input_fingerprint(spark, inputs) + json.dumps(params, sort_keys=True)).encode("utf-8")
    ).hexdigest()[:16]
    return f"{work_dir(spark)}/models/{name}-{key}"


def load_or_fit(
    spark: SparkSession, name: str, inputs: list[str], params: dict, fit: Callable[[], tuple[PipelineModel, dict]]
) -> tuple[PipelineModel, dict, str]:
    """(model, info, path): load the saved model and its info, or fit, save and return it."""
    path = model_path(spark, name, inputs, params)
    if path_committed(spark, path + "/info"):
        info = spark.read.json(path + "/info").first().asDict()
        return PipelineModel.load(path + "/model"), info, path
    model, info = fit()
    model.write().overwrite().save(path + "/model")
    spark.createDataFrame([info]).coalesce(1).write.mode("overwrite").json(path + "/info")
    # Callers always score with the model as saved, the same one later jobs will load.
    return PipelineModel.load(path + "/model"), info, path
