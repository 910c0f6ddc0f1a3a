"""Roll back an incorrectly loaded month from a trip table, as if it had never been ingested."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count

from tripworks.ingest.loading import sound_deliveries
from tripworks.ingest.trip_table import ROW_ID, WITHDRAWN_PROPERTY, FileStats, TripTable
from tripworks.operators.combine import find_hot_keys, skew_join, union_all
from tripworks.sources import catalog
from tripworks.sources.rewrites import finish_rewrite, rewrite_partitions
from tripworks.sources.scratch import held_briefly
from tripworks.sources.trip_files import find_files, extract_month


class WithdrawalResult(NamedTuple):
    """Counts of the rows removed and restored by a withdrawal, per source file."""

    removed: dict[str, int]
    restored: dict[str, int]


def withdraw_month(
    table: TripTable, source_df: DataFrame, year: int, month: int
) -> WithdrawalResult:
    """Delete the rows loaded from a month's files and restore rows rejected only as their duplicates.

    `source_df` holds the trips, with ingestion metadata, of every file merged into the table. When
    a fingerprint is deleted, all its rows are restored from the first remaining file containing it.
    A file's month comes from its name, not its trip timestamps. The month stays flagged as
    withdrawn until it is reloaded, so that a later withdrawal doesn't restore its rows.

    Only partitions that lose or gain rows are rewritten. The operation is idempotent: rerunning
    completes an interrupted withdrawal and is a no-op for a finished one.
    """
    spark = source_df.sparkSession
    year_month = f"{year:04d}-{month:02d}"
    finish_rewrite(spark, table.name)
    catalog.set_flags(spark, table.name, WITHDRAWN_PROPERTY, [year_month])
    target_df = spark.table(table.name)
    is_withdrawn = extract_month("filename") == year_month
    removed = table.extents(target_df.filter(is_withdrawn))
    if not removed:
        return WithdrawalResult({}, {})

    def filter_partitions(
        df: DataFrame, partitions: Collection[catalog.Partition]
    ) -> DataFrame:
        return df.filter(catalog.in_partitions([table.partition], partitions))

    candidate_partitions = set().union(*(stats.possible for stats in removed.values()))
    is_active = ~extract_month("filename").isin(
        *catalog.get_flags(spark, table.name, WITHDRAWN_PROPERTY)
    )
    candidates_df = filter_partitions(source_df.filter(is_active), candidate_partitions)
    existing_df = filter_partitions(target_df, candidate_partitions).select(
        ROW_ID, is_withdrawn.alias("leaves")
    )
    with (
        held_briefly(
            _find_replacement_files(existing_df, candidates_df)
        ) as replacements_df,
        held_briefly(
            _select_replacement_rows(replacements_df, candidates_df)
        ) as restored_df,
    ):
        restored = table.extents(restored_df)
        affected_partitions = {
            part
            for stats in [*removed.values(), *restored.values()]
            for part in stats.sizes
        }
        retained_df = filter_partitions(target_df, affected_partitions).filter(
            ~is_withdrawn
        )
        rewrite_partitions(
            retained_df.unionByName(restored_df), table.name, affected_partitions
        )
    return WithdrawalResult(_row_counts(removed), _row_counts(restored))


def withdraw_file(
    spark: SparkSession, source_dir: str, table: TripTable, year: int, month: int
) -> WithdrawalResult:
    """Run `withdraw_month` on a table that was loaded from all valid files in `source_dir`."""
    with sound_deliveries(
        spark, find_files(spark, source_dir, [table.service]), table
    ) as source_df:
        return withdraw_month(table, source_df, year, month)


def _find_replacement_files(
    existing_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Find the first remaining source file for each fingerprint whose rows are all being deleted."""
    return (
        union_all([existing_df, candidates_df.select(ROW_ID, "filename")])
        .groupBy(ROW_ID)
        .agg(
            bool_and("leaves").alias("freed"),
            F.min("filename").alias("successor"),
            count("filename").alias("copies"),
        )
        .filter("freed AND copies > 0")
    )


def _select_replacement_rows(
    replacements_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    total_rows = replacements_df.agg(F.sum("copies")).first()[0] or 0
    hot_keys = find_hot_keys(replacements_df, ROW_ID, "copies", total_rows)
    joined_df = skew_join(candidates_df, replacements_df, ROW_ID, "inner", hot_keys)
    return joined_df.filter("filename = successor").select(candidates_df.columns)


def _row_counts(file_stats: dict[str, FileStats]) -> dict[str, int]:
    return {filename: stats.sizes.total() for filename, stats in file_stats.items()}
