"""Dataset readers. A dataset is a directory with one ``NAME.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from garoa.functions.clock import midnight
from garoa.schemas import PAYLOAD_SCHEMA, READING_SCHEMA, Columns, to_ddl

TABLES: dict[str, Columns] = {
    "observations": {"id": "bigint", **READING_SCHEMA, "carregado_em": "timestamp"},
    "staged_observations": {"stage_id": "bigint", **READING_SCHEMA},
    "raw_payloads": {
        "payload_id": "bigint",
        "landed_at": "timestamp",
        **PAYLOAD_SCHEMA,
    },
    "api_requests": {
        "request_id": "bigint",
        "scheduled_at": "timestamp",
        "q": "string",
        "units": "string",
        "lang": "string",
    },
    "api_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "attempt": "int",
        "received_at": "timestamp",
        "status_code": "int",
        "body": "string",
        "error": "string",
    },
    "cities": {
        "city_id": "bigint",
        "city_nome": "string",
        "pais": "string",
        "longitude": "double",
        "latitude": "double",
        "altitude": "int",
    },
}


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a dataset table with an explicit schema, avoiding file reads for schema inference."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{dataset}/{name}.parquet")


def read_observations(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's historical readings."""
    return read_table(spark, dataset, "observations")


def split_by_arrival_date(
    df: DataFrame, arrival_col: str, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``cutoff_date`` (UTC) and all remaining rows."""
    is_before_cutoff = (col(arrival_col) < midnight(cutoff_date)) & isnotnull(
        arrival_col
    )
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
