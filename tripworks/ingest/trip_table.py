"""Trip tables loaded by insert-only merges, keyed on a row fingerprint."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    isnull,
    lit,
    replace,
    transform,
)
from pyspark.sql.types import StructType

from tripworks.functions.amounts import amount_text
from tripworks.functions.columns import ColumnOrName
from tripworks.functions.keys import fingerprint_binary, fingerprint_hex, joined_text
from tripworks.functions.times import date_of, month_start, time_text
from tripworks.operators.combine import (
    hot_key_threshold,
    find_hot_keys,
    skew_join,
    except_all,
    union_all,
)
from tripworks.schemas import (
    AMOUNT_TYPE,
    COLUMN_DESCRIPTIONS,
    METERED_SERVICES,
    Columns,
    Service,
    to_ddl,
)
from tripworks.session import configured
from tripworks.sources import catalog
from tripworks.sources.catalog import Partition
from tripworks.sources.rewrites import finish_rewrite
from tripworks.sources.scratch import held_briefly
from tripworks.sources.trip_files import extract_month

ROW_ID = "unique_row_id"

# Table properties that track files with a merge in progress and months whose loads have been
# rolled back.
_MERGING_PROPERTY = "tripworks.merging"
WITHDRAWN_PROPERTY = "tripworks.withdrawn"

_TIMESTAMP_DATE_PATTERN = r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}) )"


def five_fields(service: Service) -> list[str]:
    """Return SQL for the base fingerprint fields: vendor, both timestamps and both location IDs."""
    timestamp_exprs = [time_text.sql(service.pickup), time_text.sql(service.dropoff)]
    return ["vendorid", *timestamp_exprs, "pulocationid", "dolocationid"]


def seven_fields(service: Service) -> list[str]:
    """Return `five_fields` followed by fare and distance."""
    return [
        *five_fields(service),
        *map(amount_text.sql, ["fare_amount", "trip_distance"]),
    ]


@dataclass
class FileStats:
    """A file's row counts by partition, invalid row count and candidate partitions for matches."""

    sizes: Counter[Partition] = field(default_factory=Counter)
    faulty: int = 0
    possible: set[Partition] = field(default_factory=set)


@dataclass(frozen=True)
class TripTable:
    """A metered service's trip table, using the source schema and partitioned by pickup month.

    The fingerprint includes fare and distance, so a corrected fare is inserted as a new row.
    """

    name: str
    service: Service

    partition = "pickup_month"
    id_type = "string"
    allows_extra_fields = False

    def __post_init__(self) -> None:
        if self.service not in METERED_SERVICES:
            raise ValueError(
                f"{self.service.name} trips have no fingerprint; land their files"
            )

    @property
    def columns(self) -> Columns:
        """The schema used to parse source files."""
        return self.service.columns

    def identifying_fields(self) -> list[str]:
        """Return SQL expressions for the strings hashed into a trip's fingerprint."""
        return seven_fields(self.service)

    def partition_of(self, pickup_time: ColumnOrName) -> Column:
        """Return the partition value for a pickup timestamp."""
        return month_start(pickup_time)

    def create(self, spark: SparkSession) -> None:
        """Create the table if needed and finish any interrupted rollback or compaction."""
        metadata_cols = {ROW_ID: self.id_type, "filename": "string"}
        schema = StructType.fromDDL(
            to_ddl({**metadata_cols, **self.columns, self.partition: "date"})
        )
        catalog.ensure_table(
            spark, self.name, schema, [self.partition], COLUMN_DESCRIPTIONS
        )
        finish_rewrite(spark, self.name)

    def stamp(self, trips_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Add fingerprint and partition columns to trips that already have a `filename` column.

        The result has the table's columns, followed by `passthrough_cols`.
        """
        hash_fn = fingerprint_hex if self.id_type == "string" else fingerprint_binary
        return trips_df.select(
            hash_fn(self.identifying_fields()).alias(ROW_ID),
            "filename",
            *self.columns,
            self.partition_of(self.service.pickup).alias(self.partition),
            *passthrough_cols,
        )

    def insert(self, batch_df: DataFrame) -> None:
        """Append a batch prepared by `stamp` without checking for duplicates.

        Fingerprints are computed after the shuffle, as they would make up a third of its size.
        """
        self.create(batch_df.sparkSession)
        row_counts = catalog.count_rows_by_partition(batch_df, [self.partition])
        repartitioned_df = self.stamp(
            catalog.repartition_for_write(
                batch_df.drop(ROW_ID), [self.partition], row_counts
            )
        )
        with configured(batch_df.sparkSession, catalog.PACK_HASHES):
            catalog.append_table(
                repartitioned_df, self.name, [self.partition], arranged=True
            )

    def extents(self, batch_df: DataFrame) -> dict[str, FileStats]:
        """Compute per-file statistics in one pass over `stamp` output, which may include `fault`.

        Fingerprint fields are concatenated without a separator, so a row with only a pickup time
        matches one with only the same dropoff time. However, a matching row's pickup is always
        either null or one of the timestamps in the concatenated key. Unless an ID itself looks
        like part of a timestamp, those are the trip's own pickup and dropoff.
        """
        key_expr = joined_text.sql(self.identifying_fields())
        extracted_dates = f"try_cast(regexp_extract_all({key_expr}, '{_TIMESTAMP_DATE_PATTERN}') AS array<date>)"
        trip_dates = f"array(date({self.service.pickup}), date({self.service.dropoff}))"
        has_ambiguous_ids = (
            "contains(concat_ws('', vendorid, pulocationid, dolocationid), ':')"
        )
        candidate_dates = expr(
            f"IF({has_ambiguous_ids}, {extracted_dates}, {trip_dates})"
        )
        candidate_partitions = transform(
            candidate_dates, lambda day: self.partition_of(day)
        ).alias("possible")
        error_col = col("fault") if "fault" in batch_df.columns else lit(None)
        counts_df = (
            batch_df.groupBy(
                "filename", col(self.partition).alias("own"), candidate_partitions
            )
            .agg(count("*").alias("n"), count(error_col).alias("faulty"))
            .selectExpr(
                "filename",
                "string(own)",
                "CAST(possible AS array<string>)",
                "n",
                "faulty",
            )
        )
        file_stats = defaultdict(FileStats)
        for (
            filename,
            partition_value,
            candidates,
            row_count,
            invalid_count,
        ) in counts_df.collect():
            file_stats[filename].sizes[partition_value,] += row_count
            file_stats[filename].possible.update(
                (candidate,) for candidate in [*candidates, None]
            )
            file_stats[filename].faulty += invalid_count
        return dict(file_stats)

    def merge(
        self,
        batch_df: DataFrame,
        file_stats: Mapping[str, FileStats] | None = None,
        *,
        file_by_file: bool = False,
    ) -> dict[str, int]:
        """Insert trips with new fingerprints from `stamp` output and return counts per file.

        Duplicates within the batch are all inserted; with `file_by_file`, only those in the
        earliest file containing the fingerprint are. Existing rows are never updated, and only
        partitions that could contain a match are scanned. A merge interrupted at any point can be
        completed by rerunning it.

        The table lookup uses only the batch's fingerprints. Usually few of them match, so Spark
        broadcasts the matches and full rows are shuffled only for the write. The batch is scanned
        for the lookup, for the write and to compute `file_stats` if omitted, so it should be
        materialized or cached.
        """
        spark = batch_df.sparkSession
        stats_by_file = self.extents(batch_df) if file_stats is None else file_stats
        row_counts = sum((stats.sizes for stats in stats_by_file.values()), Counter())
        candidate_partitions = set().union(
            *(stats.possible for stats in stats_by_file.values())
        )
        self.create(spark)
        catalog.add_partitions(spark, self.name, [self.partition], row_counts)
        existing_df = spark.table(self.name).filter(
            catalog.in_partitions([self.partition], candidate_partitions)
        )
        resumed_files = stats_by_file.keys() & catalog.get_flags(
            spark, self.name, _MERGING_PROPERTY
        )
        load_order = _file_ordinal(stats_by_file) if file_by_file else lit(0)
        with held_briefly(
            _summarize_fingerprints(
                batch_df, existing_df, resumed_files, load_order, row_counts.total()
            )
        ) as key_stats_df:
            hot_keys = find_hot_keys(key_stats_df, ROW_ID, "copies", row_counts.total())
            new_trips_df = _select_rows_to_insert(
                batch_df, existing_df, resumed_files, load_order, key_stats_df, hot_keys
            )
            catalog.set_flags(spark, self.name, _MERGING_PROPERTY, stats_by_file)
            file_conditions = [col("filename") == name for name in stats_by_file]
            inserted_counts = catalog.append_table(
                new_trips_df,
                self.name,
                [self.partition],
                sizes=row_counts,
                counted=file_conditions,
            )
        months = {name.rpartition("_tripdata_")[2][:7] for name in stats_by_file}
        catalog.clear_flags(spark, self.name, WITHDRAWN_PROPERTY, months)
        catalog.clear_flags(spark, self.name, _MERGING_PROPERTY, stats_by_file)
        return dict(zip(stats_by_file, inserted_counts, strict=True))


class WarehouseTripTable(TripTable):
    """A trip table for analytics, with exact decimals and one partition per pickup date.

    The fingerprint is binary and excludes fare and distance, so the first version of a trip is
    retained. Extra trailing fields beyond the declared schema are ignored.
    """

    partition = "pickup_date"
    id_type = "binary"
    allows_extra_fields = True

    @property
    def columns(self) -> Columns:
        """The source schema with int as bigint, double as decimal and `trip_type` as string."""
        type_overrides = {"int": "bigint", "double": AMOUNT_TYPE}
        return {
            name: (
                "string"
                if name == "trip_type"
                else type_overrides.get(sql_type, sql_type)
            )
            for name, sql_type in self.service.columns.items()
        }

    def identifying_fields(self) -> list[str]:
        """Return SQL expressions for the vendor, both timestamps and both location IDs."""
        return five_fields(self.service)

    def partition_of(self, pickup_time: ColumnOrName) -> Column:
        """Return the date of a pickup timestamp."""
        return date_of(pickup_time)


def month_number() -> Column:
    """Return the file month as a `yyyyMM` integer; a string would force sort-based aggregation."""
    return replace(extract_month("filename"), lit("-")).cast("int")


def _file_ordinal(filenames: Iterable[str]) -> Column:
    """Return the source file's rank by name, which also distinguishes files of the same month."""
    return array_position(lit(sorted(filenames)).cast("array<string>"), col("filename"))


def _summarize_fingerprints(
    batch_df: DataFrame,
    existing_df: DataFrame,
    resumed_files: set[str],
    load_order: Column,
    trip_count: int,
) -> DataFrame:
    """Summarize batch fingerprints that already exist, span `load_order` values or are hot keys.

    `settled` indicates whether a completed write stored the fingerprint, and is null if it is not
    in the table. Unlike a join, partial aggregation reduces a heavily duplicated trip to one row
    per task before the shuffle.
    """
    key_dfs = [
        batch_df.select(ROW_ID, load_order.alias("turn")),
        existing_df.select(
            ROW_ID, (~col("filename").isin(*resumed_files)).alias("settled")
        ),
    ]
    is_hot_key = f"copies >= {hot_key_threshold(batch_df.sparkSession, trip_count)}"
    return (
        union_all(key_dfs)
        .groupBy(ROW_ID)
        .agg(
            count("turn").alias("copies"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.max("settled").alias("settled"),
        )
        .filter(
            f"copies > 0 AND settled IS NOT NULL OR first_turn != last_turn OR {is_hot_key}"
        )
    )


def _select_rows_to_insert(
    batch_df: DataFrame,
    existing_df: DataFrame,
    resumed_files: set[str],
    load_order: Column,
    key_stats_df: DataFrame,
    hot_keys: Sequence[object],
) -> DataFrame:
    """Select the batch rows that the merge needs to insert.

    An interrupted write may have stored only some duplicates of a trip. For its files, rows are
    therefore selected as in the original attempt, minus exactly those already written.
    """
    is_resumed = col("filename").isin(*resumed_files)
    is_new = isnull("settled") | is_resumed & ~col("settled")
    is_first = isnull("first_turn") | (load_order == col("first_turn"))
    joined_df = skew_join(batch_df, key_stats_df, ROW_ID, "left", hot_keys)
    candidates_df = joined_df.filter(is_new & is_first).select(batch_df.columns)
    return (
        except_all(candidates_df, existing_df.filter(is_resumed))
        if resumed_files
        else candidates_df
    )
