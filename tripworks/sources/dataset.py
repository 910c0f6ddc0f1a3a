"""Read a dataset directory that stores each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tripworks import schemas
from tripworks.functions.macro import quoted
from tripworks.schemas import Columns, Service
from tripworks.sources import filesystem

TOPICS = ("event_messages", "green_row_messages", "green_trip_messages")

TABLES: dict[str, Columns] = {
    **{s.table: {"filename": "string", **s.columns} for s in schemas.SERVICES.values()},
    **dict.fromkeys(TOPICS, schemas.MESSAGE_COLUMNS),
    "zone_lookup": schemas.ZONE_COLUMNS,
    "archive_tripdata": schemas.ARCHIVE_COLUMNS,
    "trip_file_lines": schemas.FILE_LINE_COLUMNS,
    "product_documents": schemas.DOCUMENT_COLUMNS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def get_table_sql_ref(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a path-based SQL table reference that is valid in any session."""
    return f"parquet.{quoted(filesystem.qualify_path(spark, get_table_path(data_dir, name)))}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        get_table_path(data_dir, name)
    )


def read_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read the raw trips for a service."""
    return read_table(spark, data_dir, service.table)
