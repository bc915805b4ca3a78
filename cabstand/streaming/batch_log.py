"""Per-micro-batch counts, stored with the stream's checkpoint so that totals survive restarts."""

import json
import logging
from collections.abc import Mapping
from time import monotonic, sleep
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from cabstand.storage import Location

log = logging.getLogger(__name__)

DROPPED_AS_LATE = "dropped_as_late"
_LISTENER_TIMEOUT_SECONDS = 60


class BatchLog:
    """A log of counts with one small JSON file per micro-batch, stored under the stream's ``checkpoint``."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self._folder = Location(spark, checkpoint) / "counts"

    def record(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Record a batch's counts only once, since a replay sees the first attempt's rows as already written."""
        if not self.has(batch_id):
            self._file(batch_id).write_bytes(
                json.dumps({"batch": batch_id, **counts}).encode(), replace=True
            )

    def has(self, batch_id: int) -> bool:
        return (file := self._file(batch_id)).exists() and file.size_in_bytes() > 0

    def totals(self, *names: str) -> dict[str, int]:
        """Sum the named counts across all recorded batches."""
        if not self._folder.exists():
            return dict.fromkeys(names, 0)
        entries = self.spark.read.schema(
            ", ".join(f"{name} bigint" for name in names)
        ).json(self._folder.path)
        return (
            entries.selectExpr(
                *(f"zeroifnull(sum({name})) AS {name}" for name in names)
            )
            .first()
            .asDict()
        )

    def recording_drops(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Add a listener that records how many rows the watermark drops per batch as ``DROPPED_AS_LATE``."""
        listener = _DroppedRowsListener(self)
        self.spark.streams.addListener(listener)
        return writer.queryName(listener.query_name)

    def dropped_as_late(self, query: StreamingQuery) -> int:
        """Wait for the latest non-empty batch to be recorded, then return the total from ``recording_drops``."""
        deadline = monotonic() + _LISTENER_TIMEOUT_SECONDS
        for latest_batch_id in [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ][-1:]:
            while not self.has(latest_batch_id):
                if monotonic() > deadline:
                    raise TimeoutError(
                        f"the late rows of batch {latest_batch_id} were not recorded"
                    )
                sleep(0.05)
        return self.totals(DROPPED_AS_LATE)[DROPPED_AS_LATE]

    def _file(self, batch_id: int) -> Location:
        return self._folder / f"{batch_id:010d}.json"


class _DroppedRowsListener(StreamingQueryListener):
    def __init__(self, batch_log: BatchLog):
        self.query_name = f"cabstand-{uuid4().hex}"
        self._log, self._run_id = batch_log, None

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.query_name:
            dropped = sum(
                state.numRowsDroppedByWatermark
                for state in event.progress.stateOperators
            )
            if dropped:
                log.warning(
                    "batch %d: %d rows came after their window had closed",
                    event.progress.batchId,
                    dropped,
                )
            self._log.record(event.progress.batchId, {DROPPED_AS_LATE: dropped})

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._log.spark.streams.removeListener(self)
