"""Starting, stopping and resuming a streaming job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from garoa.sources.table import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes each micro-batch.

    Spark replays a batch if the job stopped while writing it. ``store`` receives a batch label that
    is stable across retries and passes it to its writes as an idempotency key. The checkpoint is
    kept in the warehouse, under the job's name, because labels are only valid for that checkpoint.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"

    def run_once(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def start(self, every: str = "1 hour") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per interval."""
        return self._writer().trigger(processingTime=every).start()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root.path}/streams/{self.name}"
            )
            .foreachBatch(
                lambda batch, batch_id: self.store(batch, f"{self.name}-{batch_id}")
            )
        )
