"""Read and parse JSON documents that contain an array of records, such as catalog pages."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from tripworks.functions.columns import evaluate_once, first_match
from tripworks.functions.json_text import (
    NUMBER_TAG,
    STRICT_JSON_OPTIONS,
    TEXT_TAG,
    quote_numbers,
    tag_scalars,
    with_json_array,
    with_json_object,
)
from tripworks.functions.macro import let, literal, quoted
from tripworks.functions.parsing import parse_as
from tripworks.schemas import Columns, to_ddl
from tripworks.sources.catalog import replace_table

log = logging.getLogger(__name__)

MISSING_VALUE = "N/A"

STATUS_RECORD = "record"
STATUS_NOT_OBJECT = "not_object"
EMPTY = "empty"
STATUS_UNREADABLE = "unreadable"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Unicode noncharacters, which are reserved for internal use. During parsing they mark strings that
# were originally numbers, and strings that only look like JSON objects.
_NUMBER_MARKER = "\ufdd0"
_STRING_MARKER = "\ufdd1"
_STRING_OPENING_WITH_BRACE = r'([\[,]\s*+")(?=\{|\\u007[bB])'


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under a path as one (`doc_id`, `body`) row, using the file path as the ID."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        col("_metadata.file_path").alias("doc_id"), col("value").alias("body")
    )


def explode_records(
    documents_df: DataFrame,
    array_key: str,
    fields: Sequence[str],
    default: str = MISSING_VALUE,
) -> DataFrame:
    """Explode each document's top-level `array_key` array into one row per object.

    The output has `doc_id`, the object's 1-based `ordinal` in the array, and `fields` as strings:
    JSON strings are decoded, numbers are kept verbatim and other values stay JSON. A missing key
    yields `default` and a JSON null stays null. Documents whose body isn't a single complete object
    containing the array are skipped.
    """

    def extract_field(name: str) -> Column:
        matches = F.filter(
            "entries", lambda entry: entry.key.isin(name, _STRING_MARKER + name)
        )
        values = transform(matches, lambda entry: _remove_markers(entry.value))
        return try_element_at(array_prepend(values, default), lit(-1)).alias(name)

    marked_body = _mark_strings(quote_numbers("body", _NUMBER_MARKER))
    parsed_df = with_json_object(
        documents_df, "document", marked_body, {array_key: "array<string>"}
    )
    entries = map_entries(from_json("col", "map<string,string>", STRICT_JSON_OPTIONS))
    return (
        parsed_df.select("doc_id", posexplode(col("document")[array_key]))
        .filter(col("col").startswith("{"))
        .withColumn("entries", entries)
        .select(
            "doc_id", (col("pos") + 1).alias("ordinal"), *map(extract_field, fields)
        )
    )


def count_records(documents_df: DataFrame, array_key: str) -> DataFrame:
    """Count the objects in each document's array, returning `doc_id` and an `array_key` column.

    The body may be the array itself or an object with the array under `array_key`. The count is 0
    if the key is missing, and null if the body is malformed or the value isn't an array.
    """
    body = _mark_strings(col("body"))
    is_array = col("body").rlike(r"^\s*\[")
    object_schema = {array_key: "array<string>"}
    parsed_df = with_json_object(
        documents_df, "document", when(~is_array, body), object_schema
    )
    parsed_df = with_json_array(parsed_df, "bare", when(is_array, body))
    nested_array = when(
        isnotnull("document"), coalesce(col("document")[array_key], array())
    )
    objects = F.filter(
        coalesce("bare", nested_array), lambda element: element.startswith("{")
    )
    return parsed_df.select(
        "doc_id", array_size(objects).cast("bigint").alias(array_key)
    )


def array_elements(documents_df: DataFrame, columns: Columns) -> DataFrame:
    """Explode documents whose body is a JSON array into one typed row per element.

    Each row has `doc_id`, the element's 1-based `ordinal`, a `status` and `columns`, read from the
    element's top-level keys. String columns accept only JSON strings, and other types accept
    numbers or strings; any other value becomes null. The status is `STATUS_RECORD` for objects and
    `STATUS_NOT_OBJECT` for other elements. An empty array (`EMPTY`) or a malformed body
    (`STATUS_UNREADABLE`) yields one row with ordinal 0, so no document is dropped.
    """

    def parse_field(name: str, sql_type: str) -> Column:
        tagged_value = f"record.{quoted(TEXT_TAG + name)}"
        allowed_tags = [TEXT_TAG] if sql_type == "string" else [TEXT_TAG, NUMBER_TAG]
        has_allowed_tag = (
            f"left({tagged_value}, 1) IN ({', '.join(map(literal, allowed_tags))})"
        )
        untagged_value = f"IF({has_allowed_tag}, substring({tagged_value}, 2), NULL)"
        return let("text", untagged_value, parse_as.sql("text", sql_type)).alias(name)

    is_object = col("col").startswith("{")
    record_schema = to_ddl({TEXT_TAG + name: "string" for name in columns})
    status_conditions = {
        STATUS_UNREADABLE: col("unreadable"),
        EMPTY: isnull("pos"),
        STATUS_RECORD: is_object,
    }
    return (
        with_json_array(
            documents_df.select("doc_id", "body"), "items", tag_scalars("body")
        )
        .withColumn("unreadable", isnull("items"))
        .select("doc_id", "unreadable", posexplode_outer("items"))
        .withColumn(
            "record",
            evaluate_once(from_json(when(is_object, col("col")), record_schema)),
        )
        .select(
            "doc_id",
            coalesce(col("pos") + 1, lit(0)).alias("ordinal"),
            first_match(status_conditions, default=STATUS_NOT_OBJECT).alias("status"),
            *(parse_field(name, sql_type) for name, sql_type in columns.items()),
        )
    )


def load_arrays(documents_df: DataFrame, columns: Columns, table: str) -> DataFrame:
    """Overwrite a table with the output of `array_elements` and return it.

    Logs a warning if any documents are malformed.
    """
    table_df = replace_table(array_elements(documents_df, columns), table)
    if malformed_count := table_df.filter(col("status") == STATUS_UNREADABLE).count():
        log.warning(
            "%d documents are unreadable; see their status in %s",
            malformed_count,
            table,
        )
    return table_df


def write_records(records_df: DataFrame, path: str) -> DataFrame:
    """Write records to a new directory as JSON Lines, including null fields, and read them back."""
    records_df.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
        path, ignoreNullFields=False
    )
    return records_df.sparkSession.read.schema(records_df.schema).json(path)


def _mark_strings(json: Column) -> Column:
    return regexp_replace(json, _STRING_OPENING_WITH_BRACE, f"$1{_STRING_MARKER}")


def _remove_markers(text: Column) -> Column:
    restored = regexp_replace(
        text, f'"{_NUMBER_MARKER}([^"]*)"|[{_NUMBER_MARKER}{_STRING_MARKER}]', "$1"
    )
    return when(
        text.contains(_NUMBER_MARKER) | text.contains(_STRING_MARKER), restored
    ).otherwise(text)
