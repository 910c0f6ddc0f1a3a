"""Tests for file, table, scratch folder and JDBC sources. Malformed lines are synthetic."""

import gzip
from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tests.builders import (
    seconds_after_noon,
    collect_row_counts,
    column,
    csv_line,
    write_monthly_file,
    get_physical_plan,
    values,
)
from tripworks.schemas import FILE_LINE_COLUMNS, GREEN, TIMESTAMP_TYPE, YELLOW
from tripworks.session import configured, create_local_dataframe
from tripworks.sources import (
    catalog,
    csv_rows,
    documents,
    filesystem,
    parquet_files,
    queries,
    scratch,
    trip_files,
)
from tripworks.sources.dataset import read_table
from tripworks.sources.jdbc import Database, get_default_database


def read_lines(spark, folder):
    return trip_files.read_data_lines(spark, trip_files.find_files(spark, str(folder)))


def test_find_files_filters_by_service_and_month(spark, tmp_path):
    for month in ("2020-12", "2021-01", "2021-02", "2021-03"):
        write_monthly_file(tmp_path, YELLOW, month)
    write_monthly_file(tmp_path, GREEN, "2021-01")
    (tmp_path / "notes.txt").touch()
    files = trip_files.find_files(spark, str(tmp_path), [YELLOW], "2021-01", "2021-02")
    assert [file.month for file in files] == ["2021-01", "2021-02"]
    assert {file.service for file in files} == {YELLOW}


def test_skips_only_header_and_empty_lines(spark, tmp_path):
    (tmp_path / "fhv_tripdata_2021-01.csv.gz").write_bytes(
        gzip.compress(b"head\nhead\n\n \n")
    )
    (tmp_path / "fhv_tripdata_2021-02.csv.gz").write_bytes(
        gzip.compress(b"\nfirst\r\nlast")
    )
    lines = values(read_lines(spark, tmp_path).select("line"))
    assert sorted(lines) == [" ", "first", "head", "last"]


def test_skips_each_header_when_files_share_a_scan_and_task(spark, tmp_path):
    folder = tmp_path / "a [folder], {oddly} named"
    folder.mkdir()
    line_counts = {
        f"fhv_tripdata_2021-0{i}.csv": n
        for i, n in enumerate([2046, 0, 2047, 1, 5000], 1)
    }
    for name, count in line_counts.items():
        (folder / name).write_text("same\n" * (count + 1))
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        lines = read_lines(spark, folder)
        assert get_physical_plan(lines).count("FileScan text") == 1
        assert collect_row_counts(lines, "filename") == {
            (name,): count for name, count in line_counts.items() if count
        }


def test_split_file_skips_one_header_and_preserves_line_numbers(spark, tmp_path):
    (tmp_path / "fhv_tripdata_2021-01.csv").write_text(
        "".join(f"{i}\n" for i in range(1, 3001))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        data_lines = values(read_lines(spark, tmp_path).select("line"))
        numbered_lines = trip_files.read_file_lines(
            spark, trip_files.find_files(spark, str(tmp_path))
        )
        assert collect_row_counts(numbered_lines, "line_no", "line_bytes") == {
            (i, b"%d" % i): 1 for i in range(1, 3001)
        }
    assert sorted(map(int, data_lines)) == list(range(2, 3001))


def test_numbers_lines_across_part_files_in_a_single_scan(spark, tmp_path):
    folder = tmp_path / "fhv_tripdata_2021-01.csv"
    folder.mkdir()
    for part in range(30):
        (folder / f"part-{part}").write_text(f"{2 * part + 1}\n{2 * part + 2}\n")
    with configured(spark, {"spark.sql.files.minPartitionNum": "3"}):
        numbered_lines = trip_files.read_file_lines(
            spark, trip_files.find_files(spark, str(tmp_path))
        )
        assert get_physical_plan(numbered_lines).count("FileScan text") == 1
        assert collect_row_counts(numbered_lines, "line_no", "line_bytes") == {
            (i, b"%d" % i): 1 for i in range(1, 61)
        }


def test_stored_lines_round_trip_through_files(spark, tmp_path):
    line_counts = {
        "fhv_tripdata_2021-01.csv.gz": 500,
        "green_tripdata_2021-01.csv.gz": 1,
    }
    rows = [
        (name, i + 1, b"\xff,%d" % i * (i % 3))
        for name, n in line_counts.items()
        for i in range(n)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trip_files.write_files(
            create_local_dataframe(spark, rows[::-1], FILE_LINE_COLUMNS), str(tmp_path)
        )
    large_file, small_file = trip_files.find_files(spark, str(tmp_path))
    assert len(large_file.parts) > 1 and (tmp_path / small_file.name).is_file()
    assert collect_row_counts(
        trip_files.read_file_lines(spark, [large_file, small_file])
    ) == Counter(rows)


@pytest.mark.parametrize(
    "name", ["fhv_tripdata_2021-01.csv.gz", "fhv_tripdata_2021-01.csv"]
)
def test_round_trip_preserves_first_row_when_header_is_missing(spark, tmp_path, name):
    rows = [(name, 2, b"first"), (name, 9, b"last")]
    trip_files.write_files(
        create_local_dataframe(spark, rows, FILE_LINE_COLUMNS), str(tmp_path)
    )
    assert collect_row_counts(read_lines(spark, tmp_path)) == {
        (name, "first"): 1,
        (name, "last"): 1,
    }


def test_typed_and_lenient_parsers_classify_malformed_lines(spark):
    valid_line = csv_line(YELLOW)
    raw_lines = [
        valid_line,
        b"1,2",
        valid_line + b",",
        csv_line(YELLOW, fare_amount="ten"),
        valid_line + b"\xff",
    ]
    lines = column(spark, "binary", *raw_lines).select(
        col("v").cast("string").alias("line")
    )

    def collect_faults(parsed_df):
        return values(parsed_df.select("fault"))

    expected_faults = [
        None,
        "too_few_fields",
        "too_many_fields",
        "unreadable_value",
        "not_utf8",
    ]
    assert (
        collect_faults(csv_rows.parse_typed(lines, YELLOW.columns)) == expected_faults
    )
    assert (
        collect_faults(csv_rows.parse_typed(lines, YELLOW.columns, extra_fields=True))[
            2
        ]
        is None
    )
    lenient_df = csv_rows.parse_lenient(lines, YELLOW.columns)
    assert collect_faults(lenient_df) == [None, None, "too_many_fields", None, None]
    assert values(csv_rows.get_valid_rows(lenient_df).select("fare_amount")) == [
        10,
        None,
        None,
        10,
    ]


def test_strict_parse_fails_even_on_count(spark, tmp_path):
    write_monthly_file(tmp_path, YELLOW, "2021-01", csv_line(YELLOW))
    assert (
        csv_rows.parse_or_fail(read_lines(spark, tmp_path), YELLOW.columns).count() == 1
    )
    write_monthly_file(
        tmp_path, YELLOW, "2021-02", csv_line(YELLOW, passenger_count="1.0")
    )
    with pytest.raises(PySparkException, match="2021-02.csv.gz has a faulty line"):
        csv_rows.parse_or_fail(read_lines(spark, tmp_path), YELLOW.columns).count()


@pytest.mark.parametrize(
    ("reader", "service"),
    [
        (queries.read_csv_typed, "yellow"),
        (queries.read_csv_strings, "fhv"),
        (queries.external_csv_table, "green"),
    ],
)
def test_reader_returns_one_row_per_data_line(spark, awkward_dir, reader, service):
    stored_lines = read_table(spark, awkward_dir, "trip_file_lines")
    data_lines = stored_lines.filter(
        f"filename LIKE '{service}%' AND line_no > 1 AND length(line_bytes) > 0"
    )
    assert collect_row_counts(
        reader(spark, awkward_dir), "filename"
    ) == collect_row_counts(data_lines, "filename")


@pytest.mark.parametrize("reader", [queries.read_csv_typed, queries.external_csv_table])
def test_strict_reader_error_includes_filename(spark, awkward_dir, reader):
    with pytest.raises(PySparkException, match="2021-0[24].csv.gz has a faulty line"):
        reader(spark, awkward_dir, strict=True).count()


def test_empty_string_fields_parse_as_null(spark):
    lines = column(spark, "binary", b'a,""', b",b,c", b"\xff,b").selectExpr(
        "string(v) AS line"
    )
    assert csv_rows.parse_typed(lines, {"x": "string", "y": "string"}).collect() == [
        ("a", None, None, None),
        (None, "b", "too_many_fields", b",b,c"),
        (None, None, "not_utf8", b"\xff,b"),
    ]


def test_count_records_covers_every_page_including_top_level_arrays(spark):
    expected = {
        '{"products": [{}, 1, "{}", {"a": [{}]}]}': 2,
        ' [{}, null, "{", {}]': 2,
        '{"products": []}': 0,
        "[]": 0,
        "{}": 0,
        '{"products": 7}': None,
        '{"products": [{}]': None,
        '[{}]],"x":[[1]': None,
        None: None,
    }
    pages = column(spark, "string", *expected).selectExpr("v AS doc_id", "v AS body")
    assert dict(documents.count_records(pages, "products").collect()) == expected


def test_records_distinguish_missing_from_null_and_preserve_number_format(
    spark, tmp_path
):
    (tmp_path / "page.json").write_text(
        '{"products": [\n{"price": 9.90, "more": {"brand": "x"}},\n"{}",\n'
        '{"brand": "a", "brand": null, "Price": 1},\n{"brand": [1.50, "2"], "price": "1e2"}]}'
    )
    pages = documents.read_documents(spark, str(tmp_path))
    records = documents.explode_records(pages, "products", ["brand", "price"]).drop(
        "doc_id"
    )
    stored_records = documents.write_records(records, f"{tmp_path}/out")
    expected = [(1, "N/A", "9.90"), (3, None, "N/A"), (4, '[1.50,"2"]', "1e2")]
    assert sorted(stored_records.collect()) == expected
    assert '"brand":null' in "".join(
        path.read_text() for path in tmp_path.glob("out/*.json")
    )


def test_write_even_files_balances_skewed_data_and_never_overwrites(spark, tmp_path):
    skewed_df = spark.range(10_000).select(least("id", lit(9)))
    folder = tmp_path / "out"
    file_stats = parquet_files.write_even_files(skewed_df, str(folder), 4)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        parquet_files.write_even_files(skewed_df, str(folder), 2)
    paths = list(folder.glob("*.parquet"))
    assert [pq.read_metadata(path).num_rows for path in paths] == pytest.approx(
        [2500] * 4, abs=50
    )
    assert (file_stats.count, file_stats.mean_bytes) == (
        4,
        sum(p.stat().st_size for p in paths) / 4,
    )


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_write_even_files_honors_file_count_for_small_inputs(spark, tmp_path, rows):
    parquet_files.write_even_files(spark.range(0, rows, 1, 4), f"{tmp_path}/out", 4)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("out/*.parquet")
    ]
    assert (len(row_counts), sum(row_counts)) == (4, rows)


def test_write_even_files_avoids_shuffle_for_small_file_counts(
    spark, tmp_path, write_plans
):
    df = spark.range(0, 9000, 1, 7).selectExpr(
        "nullif(id % 5, 0) AS share", "'x' AS `a.b c`"
    )
    parquet_files.write_even_files(df, f"{tmp_path}/out", 3)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("out/*.parquet")
    ]
    assert row_counts == pytest.approx([3000] * 3, abs=7)
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_row_counts(df)
    assert not any("Exchange" in plan for plan in write_plans.values())
    assert [path for path in write_plans if filesystem.exists(spark, path)] == [
        f"{tmp_path}/out"
    ]


def test_write_even_files_balances_rows_above_staged_partition_limit(spark, tmp_path):
    num_files = parquet_files.MAX_STAGED_PARTITIONS + 1
    parquet_files.write_even_files(
        spark.range(0, 20 * num_files, 1, 2), f"{tmp_path}/out", num_files
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("out/*.parquet")
    ]
    assert row_counts == [20] * num_files


def test_hot_partition_of_duplicates_is_spread_across_writers(spark, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_PER_WRITER", 1000)
    df = spark.range(0, 8000, 1, 8).selectExpr(
        "IF(id % 10 = 0, 'small', 'hot') AS part"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_df = catalog.repartition_for_write(
            df, ["part"], catalog.count_rows_by_partition(df, ["part"])
        )
        writer_counts = Counter(
            part
            for part, _ in collect_row_counts(
                repartitioned_df.withColumn("task", spark_partition_id())
            )
        )
    assert writer_counts["small"] == 1 and writer_counts["hot"] > 2


def test_replace_table_restores_backup_from_interrupted_run(spark, database):
    table = f"{database}.numbers"
    catalog.replace_table(spark.range(3), table)
    catalog.rename_table(spark, table, f"{table}__former")
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(
            spark.range(1).filter("isnull(assert_true(id > 0, 'stopped'))"), table
        )
    assert spark.table(table).count() == 3


def test_replace_table_preserves_original_on_failure(spark, database):
    table = f"{database}.numbers"
    catalog.replace_table(spark.range(3), table)
    failing_df = spark.range(99).filter("isnull(assert_true(id < 90, 'stopped'))")
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(failing_df, table)
    assert spark.table(table).count() == 3
    assert values(
        catalog.replace_table(spark.table(table).filter("id = 2"), table)
    ) == [2]
    assert [
        t.name for t in spark.catalog.listTables(database) if not t.isTemporary
    ] == ["numbers"]


def test_replace_partitions_overwrites_or_drops_only_target_partitions(spark, database):
    table = f"{database}.parts"
    columns = {"v": "int", "p": "string"}
    existing_rows = [(1, "kept"), (2, "replaced"), (3, "it's gone"), (4, None)]
    catalog.replace_table(
        create_local_dataframe(spark, existing_rows, columns), table, ["p"]
    )
    replacement_df = create_local_dataframe(spark, [(5, "replaced")], columns)
    target_partitions = [("replaced",), ("it's gone",), (None,), ("new",)]
    catalog.replace_partitions(replacement_df, table, ["p"], target_partitions)
    assert sorted(spark.table(table).collect()) == [(1, "kept"), (5, "replaced")]


def test_dropping_external_table_preserves_files(spark, database, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/month")
    assert (
        catalog.register_parquet_folder(
            spark, f"{database}.outside", str(tmp_path)
        ).count()
        == 5
    )
    catalog.drop_table(spark, f"{database}.outside")
    assert spark.read.parquet(f"{tmp_path}/month").count() == 5


def test_cleanup_deletes_only_scratch_folders_created_in_scope(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        scratch.delete_temp_path(spark, str(tmp_path))
    existing_df = scratch.materialize(spark.range(3))
    with scratch.cleaned_up(spark):
        path = scratch.generate_temp_path(spark, "test")
        scratch.materialize(spark.range(3), path)
    assert scratch.get_shared_folder(spark) in path
    assert not filesystem.exists(spark, path) and existing_df.count() == 3


def test_temporary_materialization_is_cleaned_up_on_error(spark):
    with pytest.raises(InterruptedError), scratch.held_briefly(spark.range(3)) as df:
        files = df.inputFiles()
        raise InterruptedError
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_warns_about_local_path_on_cluster(spark, monkeypatch):
    scratch.get_shared_folder(spark)
    monkeypatch.setattr(scratch, "is_single_process", lambda _: False)
    with pytest.warns(UserWarning, match="all executors share"):
        scratch.get_shared_folder(spark)


def test_scratch_cleanup_deletes_embedded_database(spark):
    with scratch.cleaned_up(spark):
        database = get_default_database(spark)
        database.replace(spark.range(3), "numbers")
    with pytest.raises(Exception, match="not found"):
        Database(database.url.removesuffix(";create=true")).read(spark, "numbers")


def test_jdbc_read_balances_partitions_despite_outlier_timestamps(spark):
    timestamps = [
        None,
        datetime(2003, 1, 1),
        datetime(2071, 1, 1),
        *(seconds_after_noon(i * 3600) for i in range(1600)),
    ]
    database = get_default_database(spark)
    database.replace(column(spark, TIMESTAMP_TYPE, seconds_after_noon(0)), "moments")
    database.replace(column(spark, TIMESTAMP_TYPE, *timestamps), "moments")
    result_df = database.read(spark, "moments", split_by="v")
    assert Counter(values(result_df)) == Counter(timestamps)
    partition_sizes = collect_row_counts(
        result_df.select(spark_partition_id())
    ).values()
    assert list(partition_sizes) == pytest.approx(
        [200] * database.max_connections, abs=30
    )


def test_jdbc_replace_rewrites_table_when_task_retry_duplicates_rows(
    spark, monkeypatch
):
    tables_with_duplicates = []

    def duplicate_first_write(
        database, df, table, mode, keys, original_write=Database.write
    ):
        original_write(database, df, table, mode, keys)
        if not tables_with_duplicates:
            tables_with_duplicates.append(table)
            original_write(database, df, table, "append")

    monkeypatch.setattr(Database, "write", duplicate_first_write)
    database = get_default_database(spark)
    database.replace(spark.range(3), "numbers")
    assert tables_with_duplicates and sorted(
        values(database.read(spark, "numbers"))
    ) == [0, 1, 2]
