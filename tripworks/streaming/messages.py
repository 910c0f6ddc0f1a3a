"""Schemas, serialization and deserialization for each topic's JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tripworks.functions.amounts import finite
from tripworks.functions.json_text import encode_json, quote_numbers, with_json_object
from tripworks.functions.macro import let, literal, quoted
from tripworks.functions.parsing import parse_as, whole_number
from tripworks.functions.times import EPOCH, from_epoch_millis, time_text
from tripworks.schemas import (
    GREEN,
    SOURCE_COLUMN_NAMES,
    TIMESTAMP_TYPE,
    Columns,
    published_name,
)

EPOCH_MILLIS = "epoch_millis"
"""The type of a field that is serialized as Unix epoch milliseconds and parsed as a timestamp."""

# Types whose parsed value is unaffected by round-tripping a JSON number through a double.
_DOUBLE_ROUND_TRIP_TYPES = {"int", "bigint", "double", TIMESTAMP_TYPE}

EVENT_COLUMNS: Columns = {"test_data": "int", "event_timestamp": EPOCH_MILLIS}

GREEN_ROW_COLUMNS: Columns = {
    **GREEN.columns,
    **dict.fromkeys(SOURCE_COLUMN_NAMES, "int"),
    GREEN.pickup: "string",
    GREEN.dropoff: "string",
}

CLEAN_TRIP_COLUMNS: Columns = {
    GREEN.pickup: "string",
    GREEN.dropoff: "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "tip_amount": "double",
}


def decode(messages_df: DataFrame, schema: Columns) -> DataFrame:
    """Add the `schema` fields as columns, dropping messages that are not one complete JSON object.

    Producers may send numbers as strings and vice versa, so each value is read as a string and then
    parsed as its declared type. Missing or invalid values become null.
    """
    string_schema = dict.fromkeys(map(published_name, schema), "string")
    preserve_number_text = not set(schema.values()) <= _DOUBLE_ROUND_TRIP_TYPES
    json_col = quote_numbers("payload") if preserve_number_text else "payload"
    select_list = ", ".join(
        f"{_build_parse_expr(f'sent.{quoted(published_name(name))}', dtype)} AS {quoted(name)}"
        for name, dtype in schema.items()
    )
    struct_expr = let.sql("sent", "_object", f"struct({select_list})")
    parsed_df = with_json_object(
        messages_df, "_object", json_col, string_schema
    ).filter("_object IS NOT NULL")
    return parsed_df.selectExpr("* EXCEPT (_object)", f"inline(array({struct_expr}))")


def get_malformed_messages(messages_df: DataFrame) -> DataFrame:
    """Return the malformed messages that `decode` drops."""
    parsed_df = with_json_object(messages_df, "_object", "payload", {"_": "string"})
    return parsed_df.filter(isnull("_object")).drop("_object")


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `payload` keyed by the source column names."""
    return df.select(
        encode_json({published_name(c): c for c in df.columns}).alias("payload")
    )


def clean_trips(green_df: DataFrame) -> DataFrame:
    """Select `CLEAN_TRIP_COLUMNS` from raw green trips, filling missing values with defaults."""
    exprs_with_defaults = {
        GREEN.pickup: (time_text.sql(GREEN.pickup), literal(EPOCH)),
        GREEN.dropoff: (time_text.sql(GREEN.dropoff), literal(EPOCH)),
        "pulocationid": (whole_number.sql("pulocationid", "int"), 0),
        "dolocationid": (whole_number.sql("dolocationid", "int"), 0),
        "passenger_count": ("passenger_count", 1),
        "trip_distance": (finite.sql("trip_distance"), 0),
        "tip_amount": (finite.sql("tip_amount"), 0),
    }
    return green_df.selectExpr(
        [
            f"coalesce({expr}, {default}) AS {c}"
            for c, (expr, default) in exprs_with_defaults.items()
        ]
    )


def _build_parse_expr(raw_expr: str, dtype: str) -> str:
    return (
        from_epoch_millis.sql(raw_expr)
        if dtype == EPOCH_MILLIS
        else parse_as.sql(raw_expr, dtype)
    )
