"""Read and write each city's latest payload as a pretty-printed JSON file."""

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, to_json, unix_micros

from garoa.operators.groups import last_per_key
from garoa.schemas import PAYLOAD_SCHEMA, to_ddl
from garoa.sources.location import Location

_ARRIVAL_ORDER = ("landed_micros", "payload_id")


def _put_if_newer(fs: FileSystem, directory: str, document: dict) -> bool:
    """Write a city's document unless the existing one is at least as recent. Idempotent."""
    path = f"{directory}/{document['id']}.json"
    if fs.get_file_info(path).is_file:
        with fs.open_input_stream(path) as stream:
            existing = json.load(stream)
        if [existing[name] for name in _ARRIVAL_ORDER] >= [
            document[name] for name in _ARRIVAL_ORDER
        ]:
            return False
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(json.dumps(document, indent=4, ensure_ascii=False).encode())
    fs.move(temp_path, path)
    return True


def upsert_latest_documents(payloads: DataFrame, output_dir: Location) -> int:
    """Write each city's latest payload to ``CITY_ID.json`` and return the number of changed files.

    Tasks write the files directly. Spark's JSON writer cannot set file names or indentation, and
    would commit one directory per city sequentially.
    """
    output_dir.make_folder()
    uri = re.sub(r"^s3[an]:", "s3:", output_dir.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            documents = map(json.loads, batch.column(0).to_pylist())
            num_changed = sum(
                _put_if_newer(fs, path, document) for document in documents
            )
            yield pa.record_batch({"changed": [num_changed]})

    valid_df = payloads.filter(isnotnull("id")).select(
        *PAYLOAD_SCHEMA, "payload_id", unix_micros("landed_at").alias("landed_micros")
    )
    document = to_json(struct(*valid_df.columns), {"ignoreNullFields": "false"})
    # Cost scales with file count, not data size, so stop Spark from coalescing small partitions.
    num_partitions = output_dir.spark.sparkContext.defaultParallelism
    latest_df = last_per_key(valid_df, ["id"], *_ARRIVAL_ORDER).repartition(
        num_partitions, "id"
    )
    counts_df = latest_df.select(document).mapInArrow(write_partition, "changed long")
    return counts_df.agg(F.sum("changed")).first()[0] or 0


def read_documents(location: Location) -> DataFrame:
    """Read the payload fields from a multiline JSON file or a directory of such files."""
    reader = location.spark.read.schema(to_ddl(PAYLOAD_SCHEMA))
    return reader.json(
        location.require("Document folder"), multiLine=True, mode="FAILFAST"
    )
