"""Streaming ingestion of monthly files from a landing directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripworks.ingest.loading import LOADED, OUTCOME_COLUMNS, FileOutcome, load_files
from tripworks.ingest.trip_table import TripTable
from tripworks.schemas import to_ddl
from tripworks.session import create_local_dataframe
from tripworks.sources import catalog
from tripworks.sources.trip_files import (
    FILENAME_PATTERN,
    find_files,
    extract_month,
    extract_service,
)
from tripworks.streaming.runs import Run
from tripworks.streaming.topics import UNLIMITED_FILE_AGE

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def load_arriving_files(
    spark: SparkSession,
    folder: str,
    tables: Sequence[TripTable],
    log_table: str,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge each new file into its service's table and record the outcome in `log_table`.

    The stream reads only file paths, in arrival order. Duplicate trips are attributed to a file by
    filename order, so each batch loads all pending files up to its greatest filename per service.
    An invalid file is logged as failed without stopping the stream. It is retried on startup and
    whenever a later file arrives, so it can be repaired in place. Files must be added atomically,
    for example by renaming.
    """

    def load_pending_files(filenames_df: DataFrame) -> None:
        session = filenames_df.sparkSession
        max_month_by_service = dict(
            filenames_df.groupBy(extract_service("name"))
            .agg(F.max(extract_month("name")))
            .collect()
        )
        logged_outcomes = {
            FileOutcome(*row) for row in session.table(log_table).collect()
        }
        loaded_filenames = {
            outcome.filename for outcome in logged_outcomes if outcome.status == LOADED
        }
        outcomes = []
        for table in tables:
            if last_month := max_month_by_service.get(table.service.name):
                files = find_files(
                    session, folder, [table.service], last_month=last_month
                )
                if pending_files := [
                    file for file in files if file.unpacked_name not in loaded_filenames
                ]:
                    outcomes += load_files(session, pending_files, table)
        if new_outcomes := [
            outcome for outcome in outcomes if outcome not in logged_outcomes
        ]:
            catalog.append_table(
                create_local_dataframe(session, new_outcomes, OUTCOME_COLUMNS),
                log_table,
            )
        for table_name in (log_table, *(table.name for table in tables)):
            spark.catalog.refreshTable(table_name)

    catalog.ensure_table(spark, log_table, StructType.fromDDL(to_ddl(OUTCOME_COLUMNS)))
    for table in tables:
        table.create(spark)
    load_pending_files(spark.table(log_table).selectExpr("filename AS name"))
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    filename_col = regexp_extract(
        "path", rf"/({FILENAME_PATTERN})(?:/[^/]+)?\z", 1
    ).alias("name")
    stream_df = reader.load(folder, recursiveFileLookup=True).select(filename_col)
    return run.each_batch(stream_df, lambda batch_df, _: load_pending_files(batch_df))
