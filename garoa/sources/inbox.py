"""A landing directory for Parquet batches, used as a streaming file source."""

from pyspark.sql import DataFrame

from garoa.schemas import Columns, to_ddl
from garoa.sources.location import Location


class Inbox:
    """A directory of Parquet files with a fixed schema and one subdirectory per batch."""

    def __init__(self, location: Location, columns: Columns) -> None:
        self.location = location
        self.columns = columns

    def deliver(self, df: DataFrame, batch_name: str) -> None:
        """Write ``df`` atomically as a new batch, skipping the write if the batch exists."""
        target = self.location / batch_name
        if not target.exists():
            target.publish(
                lambda temp_dir: df.select(*self.columns).write.parquet(temp_dir.path)
            )

    def stream(self) -> DataFrame:
        self.location.make_folder()
        reader = self.location.spark.readStream.schema(to_ddl(self.columns))
        return reader.option("recursiveFileLookup", "true").parquet(self.location.path)
