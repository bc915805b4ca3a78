"""File and folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from contextlib import closing
from dataclasses import dataclass
from secrets import randbelow
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _resolve(self):
        path = self._hadoop_path()
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def require(self, label: str) -> "Location":
        """Return this location if it exists, otherwise raise ``FileNotFoundError`` with ``label`` in the message."""
        if not self.exists():
            raise FileNotFoundError(f"{label} not found: {self.path}")
        return self

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a fully committed write."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        (self / "_SUCCESS").touch()

    def names(self) -> list[str]:
        """List sorted entry names, skipping those Spark treats as hidden. Empty if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified_millis(self) -> int | None:
        """Return the modification time, or None if the file is missing, e.g. after a concurrent delete."""
        fs, path = self._resolve()
        try:
            return fs.getFileStatus(path).getModificationTime()
        except Py4JJavaError as exc:
            if "FileNotFoundException" not in exc.java_exception.toString():
                raise
            return None

    def set_modified_millis(self, millis: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, millis, -1)

    def make_folder(self) -> "Location":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def touch(self) -> None:
        fs, path = self._resolve()
        fs.createNewFile(path)

    def write_bytes(self, content: bytes, replace: bool = False) -> None:
        """Write a small file. Fails if the file already exists, unless ``replace`` is set."""
        fs, path = self._resolve()
        with closing(fs.create(path, replace)) as stream:
            stream.write(content)


@dataclass(frozen=True)
class OwnFolder(Location):
    """A uniquely named temporary folder owned by this run. No other kind of location can be deleted or moved.

    When used as a context manager, it is deleted on exit.
    """

    @classmethod
    def make(cls, parent: Location, prefix: str) -> "OwnFolder":
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").path)
        folder.make_folder()
        return folder

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def hand_over(self, target: Location) -> None:
        """Move the subfolders into ``target``, which must be on the same file system and have no concurrent writer.

        New subfolders are moved whole. If a subfolder already exists in ``target``, the files are moved into it.
        """
        (fs, source), destination, existing = (
            self._resolve(),
            target._hadoop_path(),
            set(target.names()),
        )
        for name in self.names():
            for entry in (
                [f"/{name}/{file}" for file in (self / name).names()]
                if name in existing
                else [f"/{name}"]
            ):
                if not fs.rename(source.suffix(entry), destination.suffix(entry)):
                    raise OSError(f"could not move {self.path}{entry} to {target.path}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append writer that commits only ``df`` and writes the marker checked by ``is_complete``.

    A killed write leaves completed task output under ``_temporary/<attempt>``. Spark uses attempt 0 for every write,
    so the next one would commit those orphaned files along with its own. A random attempt id prevents that.
    """
    return (
        df.write.mode("append")
        .option("mapreduce.job.application.attempt.id", 1 + randbelow(2**31 - 1))
        .option(SUCCESS_MARKER_OPTION, True)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Other inputs are returned unchanged.

    Spark's minimum split size is 4 MB, which puts about 40,000 messages or 200,000 raw trips on a single core.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size_in_bytes() for file in files)
    num_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(len(files), total_bytes // _MIN_SPLIT_BYTES)
        else df
    )
