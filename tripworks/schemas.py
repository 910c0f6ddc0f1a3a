"""Definitions of the three trip services and the schemas of all inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Column names, in order, with their SQL types."""

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"


@dataclass(frozen=True, eq=False)
class Service:
    """A trip service type and the schema of its monthly files.

    `sender` names the reporting vendor or base column; `pickup` and `dropoff` name the timestamps.
    """

    name: str
    label: str
    sender: str
    pickup: str
    dropoff: str
    columns: Columns

    @property
    def table(self) -> str:
        """The raw table name, which is also the filename prefix of the monthly files."""
        return f"{self.name}_tripdata"


YELLOW = Service(
    name="yellow",
    label="Yellow",
    sender="vendorid",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns={
        "vendorid": "string",
        "tpep_pickup_datetime": TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": TIMESTAMP_TYPE,
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "string",
        "store_and_fwd_flag": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
)

GREEN = Service(
    name="green",
    label="Green",
    sender="vendorid",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns={
        "vendorid": "string",
        "lpep_pickup_datetime": TIMESTAMP_TYPE,
        "lpep_dropoff_datetime": TIMESTAMP_TYPE,
        "store_and_fwd_flag": "string",
        "ratecodeid": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": "double",
    },
)

FHV = Service(
    name="fhv",
    label="FHV",
    sender="dispatching_base_num",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    columns={
        "dispatching_base_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "string",
        "dolocationid": "string",
        "sr_flag": "string",
        "affiliated_base_number": "string",
    },
)

METERED_SERVICES = (GREEN, YELLOW)
SERVICES = {service.name: service for service in (GREEN, YELLOW, FHV)}

# The amounts that should add up to a metered trip's `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

ZONE_COLUMNS: Columns = {
    "locationid": "string",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

ARCHIVE_COLUMNS: Columns = {
    "service": "string",
    "data_year": "int",
    "vendor_id": "string",
    "pickup_datetime": TIMESTAMP_TYPE,
    "dropoff_datetime": TIMESTAMP_TYPE,
    "store_and_fwd_flag": "string",
    "rate_code": "string",
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "ehail_fee": AMOUNT_TYPE,
    "imp_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_type": "int",
    "trip_type": "int",
    "pickup_location_id": "string",
    "dropoff_location_id": "string",
}

FILE_LINE_COLUMNS: Columns = {
    "filename": "string",
    "line_no": "bigint",
    "line_bytes": "binary",
}
MESSAGE_COLUMNS: Columns = {"msg_id": "bigint", "payload": "string"}
DOCUMENT_COLUMNS: Columns = {"doc_id": "bigint", "body": "string"}
PRODUCT_COLUMNS: Columns = {
    "id": "bigint",
    "title": "string",
    "category": "string",
    "brand": "string",
    "price": AMOUNT_TYPE,
}

# Columns with mixed-case names in source file headers and JSON messages.
SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "Fingerprint by which a load recognizes the trip",
    "filename": "Monthly file that delivered the row",
    "vendorid": "Vendor of the meter",
    "tpep_pickup_datetime": "Start of the trip",
    "tpep_dropoff_datetime": "End of the trip",
    "lpep_pickup_datetime": "Start of the trip",
    "lpep_dropoff_datetime": "End of the trip",
    "passenger_count": "Passengers on board",
    "trip_distance": "Metered miles",
    "ratecodeid": "Tariff applied",
    "store_and_fwd_flag": "Y if the meter sent the record later, otherwise N",
    "pulocationid": "Zone where the trip started",
    "dolocationid": "Zone where the trip ended",
    "payment_type": "1 card, 2 cash, 3 no charge, 4 dispute, 5 unknown, 6 voided",
    "trip_type": "1 street hail, 2 dispatch",
    "fare_amount": "Metered fare",
    "extra": "Peak and night supplements",
    "mta_tax": "Transit tax",
    "tip_amount": "Recorded tip",
    "tolls_amount": "Tolls paid",
    "ehail_fee": "Fee for hailing by app",
    "improvement_surcharge": "Fleet improvement levy",
    "total_amount": "Everything charged for the trip",
    "congestion_surcharge": "Congestion levy",
    "pickup_date": "Day of the pickup",
    "pickup_month": "First day of the month of the pickup",
}


def published_name(column: str) -> str:
    """Return the column name as it appears in source file headers and messages."""
    return SOURCE_COLUMN_NAMES.get(column, column)


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
