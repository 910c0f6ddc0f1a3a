"""File discovery and line-level readers for the monthly trip CSV files.

Files are named `{service}_tripdata_{yyyy}-{MM}.csv`, usually with a `.gz` suffix. Gzip is not
splittable, so a large month may instead be a directory of the same name that contains part files,
ordered by name.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from posixpath import basename, commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, substring, substring_index

from tripworks.functions.columns import ColumnOrName, any_of, first_match
from tripworks.functions.csv_text import split_fields
from tripworks.functions.macro import literal, quoted
from tripworks.schemas import FILE_LINE_COLUMNS, SERVICES, Service
from tripworks.session import create_local_dataframe
from tripworks.sources import filesystem, scratch
from tripworks.sources.dataset import read_table

FILENAME_PATTERN = rf"({'|'.join(SERVICES)})_tripdata_(\d{{4}}-\d{{2}})\.csv(?:\.gz)?"

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
_ROWS_PER_TASK = 1 << 33
_CHUNK_LINES = 2048
_HEADER_BYTES = 1 << 16


@dataclass(frozen=True)
class TripFile:
    """The source file for one service and one month (`yyyy-MM`)."""

    name: str
    service: Service
    month: str
    parts: tuple[str, ...]

    @property
    def unpacked_name(self) -> str:
        """The filename without `.gz`, as stored with the file's rows."""
        return self.name.removesuffix(".gz")

    @property
    def first_day(self) -> date:
        """The first day of the file's month."""
        return date.fromisoformat(f"{self.month}-01")


def extract_service(filename: ColumnOrName) -> Column:
    """Extract the service name from a filename."""
    return substring_index(filename, "_", 1)


def extract_month(filename: ColumnOrName) -> Column:
    """Extract the `yyyy-MM` month from a filename."""
    return substring(substring_index(filename, "_tripdata_", -1), 1, 7)


def get_expected_field_count(filename: ColumnOrName) -> Column:
    """Return the expected number of fields per line, based on the file's service."""
    return first_match(
        {len(s.columns): extract_service(filename) == s.name for s in SERVICES.values()}
    )


def find_files(
    spark: SparkSession,
    folder: str,
    services: Iterable[Service] = SERVICES.values(),
    first_month: str = "0000-01",
    last_month: str = "9999-12",
) -> list[TripFile]:
    """List the trip files for the given services and inclusive month range, sorted by name."""
    service_names = {service.name for service in services}
    files_by_name = {}
    for entry in filesystem.list_folder(spark, folder):
        match = re.fullmatch(FILENAME_PATTERN, entry.name)
        if (
            match
            and match[1] in service_names
            and first_month <= match[2] <= last_month
        ):
            parts = (
                filesystem.list_folder(spark, entry.path)
                if entry.is_folder
                else [entry]
            )
            file = TripFile(
                entry.name, SERVICES[match[1]], match[2], tuple(p.path for p in parts)
            )
            if file.unpacked_name in files_by_name:
                raise ValueError(
                    f"{folder} holds {file.unpacked_name} both packed and unpacked"
                )
            files_by_name[file.unpacked_name] = file
    return [file for file in files_by_name.values() if file.parts]


def find_file(
    spark: SparkSession, folder: str, service: Service, month: str
) -> TripFile:
    """Return the trip file for a service and `yyyy-MM` month, or raise `FileNotFoundError`."""
    if files := find_files(spark, folder, [service], month, month):
        return files[0]
    raise FileNotFoundError(f"{folder} has no {service.name} file for {month}")


def read_data_lines(
    spark: SparkSession, files: Sequence[TripFile], *, unpacked_names: bool = False
) -> DataFrame:
    """Read lines as (`filename`, `line`), preserving bytes and skipping headers and empty lines."""
    return spark.sql(build_data_lines_sql(spark, files, unpacked_names=unpacked_names))


def build_data_lines_sql(
    spark: SparkSession, files: Sequence[TripFile], *, unpacked_names: bool = False
) -> str:
    """Build the session-independent query for `read_data_lines`, using one scan for all files.

    Lines are repartitioned in chunks, so parsing runs in parallel even when a single task
    decompresses the file. A line is a header if the previous line came from a different file, so
    each chunk also includes the last line of the previous chunk.
    """
    if not files:
        return "SELECT '' AS filename, '' AS line WHERE false"
    first_parts = ", ".join(
        literal(f"{file.name}/{basename(file.parts[0])}") for file in files
    )
    filename_expr = (
        "regexp_replace(filename, '[.]gz$', '')" if unpacked_names else "filename"
    )
    return f"""
    SELECT {filename_expr} AS filename, line FROM (
        SELECT *, lag(opening) OVER (PARTITION BY chunk ORDER BY place) AS opening_before
        FROM (
            SELECT filename, line, place,
                   IF(start = 0 AND concat(filename, '/', part) IN ({first_parts}), filename, NULL)
                       AS opening,
                   explode(sequence(place DIV {_CHUNK_LINES}, (place + 1) DIV {_CHUNK_LINES}))
                       AS chunk
            FROM ({_build_scan_sql(spark, files)})
        )
    )
    WHERE CASE WHEN opening IS NULL OR opening = opening_before
               THEN chunk = place DIV {_CHUNK_LINES} AND line != '' END"""


def read_header(spark: SparkSession, file: TripFile) -> list[str]:
    """Return the fields of a file's header line."""
    header_row = spark.read.text(file.parts[0]).select(split_fields("value")).first()
    return [] if header_row is None else header_row[0]


def get_bom_and_newline_sizes(spark: SparkSession, file: TripFile) -> tuple[int, int]:
    """Return the byte sizes of a file's byte order mark and line ending, which Spark strips.

    Assumes that every line has the same line ending as the first.
    """
    leading_bytes = filesystem.read_first_bytes(spark, file.parts[0], _HEADER_BYTES)
    bom_size = len(BOM_UTF8) if leading_bytes.startswith(BOM_UTF8) else 0
    return bom_size, 2 if re.match(rb"[^\r\n]*\r\n", leading_bytes) else 1


def read_file_lines(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    """Read every line of `files` as (`filename`, `line_no`, `line_bytes`), for auditing.

    Each task numbers the lines in its own input split. A second pass offsets those numbers by the
    line counts of the preceding splits.
    """
    if not files:
        return create_local_dataframe(spark, [], FILE_LINE_COLUMNS)
    split_keys = ["filename", "part", "start"]
    lines_df = spark.sql(_build_scan_sql(spark, files)).selectExpr(
        *split_keys,
        f"place % {_ROWS_PER_TASK} AS position",
        "binary(line) AS line_bytes",
    )
    file_window = Window.partitionBy("filename").orderBy(
        _zero_pad_numbers("part"), "part", "start"
    )
    cumulative_count = F.sum("size").over(file_window)
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .select(*split_keys, (cumulative_count - col("last")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    joined_df = lines_df.join(scratch.materialize(offsets_df), split_keys)
    return joined_df.select("filename", line_no, "line_bytes").hint("rebalance")


def write_files(lines_df: DataFrame, folder: str) -> None:
    """Write (`filename`, `line_no`, `line_bytes`) rows back out as gzipped trip files.

    A file written by multiple tasks becomes a directory of part files. Each file is staged and
    renamed into place only once complete. If line 1 is missing, an empty line is inserted so that
    readers do not mistake the first trip for the header.
    """
    spark = lines_df.sparkSession
    staging_path = scratch.generate_temp_path(spark, "files", inside=folder)
    min_line_numbers = lines_df.groupBy("filename").agg(F.min("line_no")).collect()
    blank_headers = [
        (filename, 1, b"")
        for filename, min_line_no in min_line_numbers
        if min_line_no > 1
    ]
    if blank_headers:
        lines_df = lines_df.unionByName(
            create_local_dataframe(spark, blank_headers, FILE_LINE_COLUMNS)
        )
    (
        lines_df.repartitionByRange("filename", "line_no")
        .sortWithinPartitions("filename", "line_no")
        .select("filename", col("line_bytes").cast("string"))
        .write.partitionBy("filename")
        .text(staging_path, compression="gzip")
    )
    for entry in filesystem.list_folder(spark, staging_path):
        parts = filesystem.list_folder(spark, entry.path)
        filename = entry.name.removeprefix("filename=")
        source = parts[0] if len(parts) == 1 and filename.endswith(".gz") else entry
        filesystem.rename(spark, source.path, f"{folder}/{filename}")
    scratch.delete_temp_path(spark, staging_path)


def restore_files(spark: SparkSession, data_dir: str, *services: Service) -> str:
    """Restore the dataset's files for `services` to a temporary directory and return its path."""
    service_filter = any_of(
        col("filename").startswith(service.table) for service in services
    )
    folder = scratch.generate_temp_path(spark, "deliveries")
    write_files(
        read_table(spark, data_dir, "trip_file_lines").filter(service_filter), folder
    )
    return folder


def _build_scan_sql(spark: SparkSession, files: Sequence[TripFile]) -> str:
    """Build a query for each `line`, its `filename`, `part`, split `start` and row ID (`place`)."""
    parts = [part for file in files for part in file.parts]
    folder = commonprefix(parts).rpartition("/")[0]
    relative_paths = ",".join(
        _escape_glob(part.removeprefix(f"{folder}/")) for part in parts
    )
    glob_pattern = (
        f"{_escape_glob(filesystem.qualify_path(spark, folder))}/{{{relative_paths}}}"
    )
    parent_dir_expr = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    filenames = ", ".join(literal(file.name) for file in files)
    return f"""
    SELECT IF({parent_dir_expr} IN ({filenames}), {parent_dir_expr}, _metadata.file_name) AS filename,
           url_decode(replace(_metadata.file_name, '+', '%2B')) AS part,
           _metadata.file_block_start AS start, monotonically_increasing_id() AS place,
           value AS line
    FROM text.{quoted(glob_pattern)}"""


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _zero_pad_numbers(name: ColumnOrName) -> Column:
    """Zero-pad the numbers in a name to a fixed width, so that part 10 sorts after part 9."""
    padded = regexp_replace(name, r"\d+", "0" * 20 + "$0")
    return regexp_replace(padded, r"0*(\d{20,})", "$1")
