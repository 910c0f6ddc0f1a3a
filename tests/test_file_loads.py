"""Tests for strict, schema-inferred and JSON loads. Malformed lines and documents are synthetic."""

import gzip
from codecs import BOM_UTF8
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import NOON, collect_row_counts, csv_line, write_monthly_file
from tripworks.schemas import DOCUMENT_COLUMNS, FHV
from tripworks.session import create_local_dataframe
from tripworks.sources import documents, strict
from tripworks.sources.trip_files import find_files


def test_strict_read_reports_first_error_location_and_loads_valid_files(
    spark, tmp_path
):
    valid_file = write_monthly_file(
        tmp_path, FHV, "2021-01", csv_line(FHV), b"", csv_line(FHV)
    )
    valid_prefix = BOM_UTF8 + b"header\r\n\r\n" + csv_line(FHV) + b"\r\n"
    malformed_file = tmp_path / "fhv_tripdata_2021-02.csv.gz"
    malformed_file.write_bytes(
        gzip.compress(valid_prefix + csv_line(FHV, dropoff="soon") + b"\r\n\xff\r\n")
    )
    files = find_files(spark, str(tmp_path))

    valid_df, report_df = strict.read_valid_files(spark, files, FHV)
    assert collect_row_counts(valid_df, "filename", FHV.pickup) == {
        (valid_file.name, NOON): 2
    }
    assert set(collect_row_counts(report_df)) == {
        (valid_file.name, "read", 2, None, None, None, None),
        (malformed_file.name, "failed", 0, "value", 4, len(valid_prefix), FHV.dropoff),
    }
    with pytest.raises(PySparkException, match=malformed_file.name):
        strict.read_or_fail(spark, files[1]).count()


def test_explodes_json_arrays_and_reports_empty_or_unreadable_documents(spark):
    json_array = r""" [
        {"id": "017", "title": "old", "title": "#1 \"a\"", "price": 1.0049999999999999},
        {"id": 17.0, "title": true, "price": "2.5e0", "Title": "x"},
        {"title": 5, "more": {"id": 1}},
        "{}", null, [{"id": 1}]
    ] """
    unreadable = [None, "", "null", "{}", "[1] x", "[1],[2]", '[{"id": 1}', '["a]']
    docs = create_local_dataframe(
        spark, enumerate([json_array, "[ ]", *unreadable]), DOCUMENT_COLUMNS
    )
    schema = {"id": "bigint", "title": "string", "price": "decimal(18,2)"}
    null_fields = (None, None, None)
    assert sorted(
        collect_row_counts(documents.array_elements(docs, schema)).elements()
    ) == [
        (0, 1, "record", 17, '#1 "a"', Decimal("1.00")),
        (0, 2, "record", None, None, Decimal("2.50")),
        (0, 3, "record", *null_fields),
        *((0, ordinal, "not_object", *null_fields) for ordinal in (4, 5, 6)),
        (1, 0, "empty", *null_fields),
        *(
            (doc_id, 0, "unreadable", *null_fields)
            for doc_id in range(2, 2 + len(unreadable))
        ),
    ]
