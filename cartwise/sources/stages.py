"""Output directories for resumable jobs."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwise.sources import folders
from cartwise.sources.tables import overwrite_writer


def claim_folder(spark: SparkSession, path: str, **parameters: Any) -> None:
    """Store a run's parameters with its output, so a run with different ones cannot reuse it."""
    params_path = f"{path}/_parameters.json"
    current_params = json.dumps(parameters, sort_keys=True, default=repr)
    stored_params = folders.exists(spark, params_path) and folders.read_text_file(
        spark, params_path
    )
    if not stored_params:
        folders.write_text_file(spark, params_path, current_params)
    elif stored_params != current_params:
        raise ValueError(
            f"{path} holds a run with {stored_params}; use another folder for {current_params}"
        )


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Hash file metadata to detect added, removed or rewritten files without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    checksum = "bit_xor(xxhash64(path, length, modificationTime)) AS checksum"
    return files.selectExpr("count(*) AS files", checksum).first().asDict()


class Stages:
    """The named outputs of a run, each computed only if no earlier attempt committed it."""

    def __init__(
        self, spark: SparkSession, path: str, inputs: Sequence[str], **parameters: Any
    ):
        claim_folder(spark, path, input_files=_fingerprint(spark, inputs), **parameters)
        self.spark = spark
        self.path = path

    def table(
        self,
        name: str,
        schema: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        stage_path = f"{self.path}/{name}"
        if not folders.is_finished(self.spark, stage_path):
            df = compute().select(*StructType.fromDDL(schema).names)
            overwrite_writer(df, stage_path, partition_by).parquet(stage_path)
        return self.spark.read.schema(schema).parquet(stage_path)
