"""Where jobs put the tables they store: a fresh folder under the cluster's checkpoint directory."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session (`spark.checkpoint.dir`).

    Without one, a session on one machine gets a folder in its SQL warehouse.
    On a cluster that is an error: its machines need a folder that they share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tickbars-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for the tables and checkpoints of one job run."""
    return os.path.join(checkpoint_root(spark), "tickbars", f"{job}-{uuid.uuid4().hex}")


class RunFolder:
    """A new folder for the intermediate tables of one run of a job.

    Written tables end the lineage, so a lost executor costs no more than the
    work since the last one.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._path = new_run_folder(spark, job)
        self._tables = 0

    def store(self, table: DataFrame) -> DataFrame:
        """Write a table as Parquet and return it as read from there."""
        self._tables += 1
        path = os.path.join(self._path, f"table-{self._tables}")
        table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)
