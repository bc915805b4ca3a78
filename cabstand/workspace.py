"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from cabstand.session import is_local_mode
from cabstand.storage import Location, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# About 100 MB for rows with a dozen numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    local_folder = OwnFolder.make(
        Location(spark, f"file://{tempfile.gettempdir()}"), "cabstand"
    )
    local_folder.remove_at_exit()
    spark.sparkContext.setCheckpointDir(local_folder.path)
    return local_folder


def create_temp_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = OwnFolder.make(get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving Spark accurate size statistics."""
    return ScratchTable().store(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    return ScratchTable().store_measured(df, **metrics)


class ScratchTable:
    """Temporary table for iterative algorithms. Each result is deleted as soon as the next one is materialized.

    When used as a context manager, it also deletes the last result on exit.
    """

    def __init__(self):
        self._folder: OwnFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        target = create_temp_folder(df.sparkSession, "rows")
        df.write.mode("append").parquet(target.path)
        self._supersede(target)
        return df.sparkSession.read.schema(df.schema).parquet(target.path)

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        materialized_df = self.store(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return materialized_df, observation.get

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._supersede(None)

    def _supersede(self, new_folder: OwnFolder | None) -> None:
        if self._folder is not None:
            self._folder.remove()
        self._folder = new_folder


def prepare_lookup_df(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it has at most ``max_broadcast_rows`` rows.

    Larger inputs use a shuffle join. Once materialized they are plain scans, which lets AQE split skewed keys.
    """
    materialized_df, metrics = materialize_with_metrics(df, count=count("*"))
    return (
        broadcast(materialized_df)
        if metrics["count"] <= max_broadcast_rows
        else materialized_df
    )
