"""DuckDB SQL equivalents of the file queries."""

from tripworks.functions.sql import cents, total, parse_as_type, union
from tripworks.schemas import (
    FHV,
    GREEN,
    METERED_SERVICES,
    SERVICES,
    YELLOW,
    Columns,
    Service,
)

SPLIT_LINES = """
SELECT filename, line_no, line_bytes, split_part(filename, '_', 1) AS service,
       line_no > 1 AND octet_length(line_bytes) > 0 AS is_data,
       try(decode(line_bytes)) IS NOT NULL AS is_utf8,
       list_transform(
           regexp_extract_all(closed || ',', '((?:[^",]|"[^"]*")*),', 1),
           lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
       ) AS fields
FROM (
    SELECT *, decode(line_bytes, 'ignore') AS line,
           line || if(len(regexp_extract_all(line, '"')) % 2 = 1, '"', '') AS closed
    FROM trip_file_lines
)"""


def build_typed_lines_sql(
    service: Service, columns: Columns | None = None, extra_fields: bool = False
) -> str:
    """Build a query that parses a service's data lines into typed columns and a `fault` code."""
    columns = columns or service.columns
    raw_exprs = {
        name: f"if(is_utf8, nullif(fields[{i}], ''), NULL)"
        for i, name in enumerate(columns, 1)
    }
    select_list = ", ".join(
        f"{parse_as_type(raw_exprs[name], dtype)} AS {name}"
        for name, dtype in columns.items()
    )
    parse_failed = " OR ".join(
        f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in raw_exprs.items()
    )
    return f"""
    SELECT filename, {select_list},
           CASE WHEN NOT is_utf8 THEN 'not_utf8'
                WHEN len(fields) < {len(columns)} THEN 'too_few_fields'
                WHEN len(fields) > {len(columns)} AND NOT {extra_fields} THEN 'too_many_fields'
                WHEN {parse_failed} THEN 'unreadable_value' END AS fault,
           if(fault IS NULL, NULL, line_bytes) AS line_bytes
    FROM ({SPLIT_LINES}) WHERE is_data AND service = '{service.name}'"""


def build_valid_files_sql(lines_sql: str) -> str:
    """Build a query that selects the typed rows of files with no malformed lines."""
    return f"""
    SELECT * EXCLUDE (fault, line_bytes) FROM ({lines_sql})
    QUALIFY count(fault) OVER (PARTITION BY filename) = 0"""


def build_text_fields_sql(service: Service) -> str:
    """Build a query that selects the fields of a service's UTF-8 data lines as strings."""
    select_list = ", ".join(
        f"fields[{i}] AS {name}" for i, name in enumerate(service.columns, start=1)
    )
    return f"""
    SELECT filename, {select_list} FROM ({SPLIT_LINES})
    WHERE is_data AND is_utf8 AND service = '{service.name}'"""


def build_product_fields_sql(*field_names: str) -> str:
    """Build a query that selects the given fields of every product as strings."""
    select_list = ", ".join(
        f"if(list_contains(json_keys(product), '{name}'), product ->> '{name}', 'N/A') AS {name}"
        for name in field_names
    )
    return f"""
    SELECT doc_id, ordinal, {select_list} FROM (
        SELECT doc_id, unnest(items) AS product, generate_subscripts(items, 1)::INT AS ordinal
        FROM (SELECT *, try(json_extract(body, '$.products[*]')) AS items FROM product_documents)
    ) WHERE json_type(product) = 'OBJECT'"""


def _build_line_errors_sql(service: Service) -> str:
    """Build a query for the `fault` code and failing column of each of a service's data lines."""
    num_columns = len(service.columns)
    parse_error_cases = " ".join(
        f"WHEN fields[{i}] <> '' AND ({parse_as_type(f'fields[{i}]', dtype)}) IS NULL THEN '{name}'"
        for i, (name, dtype) in enumerate(service.columns.items(), start=1)
    )
    return f"""
    SELECT filename, line_no, CASE {parse_error_cases} END AS unreadable,
           CASE WHEN NOT is_utf8 THEN 'encoding' WHEN len(fields) < {num_columns} THEN 'short'
                WHEN len(fields) > {num_columns} THEN 'long' WHEN unreadable IS NOT NULL THEN 'value'
           END AS fault,
           CASE fault WHEN 'short' THEN {list(service.columns)}[len(fields) + 1]
                      WHEN 'value' THEN unreadable END AS column_name
    FROM ({SPLIT_LINES}) WHERE is_data AND service = '{service.name}'"""


READ_CSV_STRICT = f"""
WITH judged AS ({union(map(_build_line_errors_sql, SERVICES.values()))}), placed AS (
    SELECT filename, line_no, (min(line_no) OVER so_far > 1)::INT AS blank_header,
           blank_header + row_number() OVER so_far AS line_number,
           (blank_header + sum(size) OVER so_far - size)::BIGINT AS byte_offset
    FROM (SELECT *, octet_length(line_bytes) + 1 AS size FROM trip_file_lines)
    WINDOW so_far AS (PARTITION BY filename ORDER BY line_no)
), first_faults AS (
    SELECT * FROM judged JOIN placed USING (filename, line_no) WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no) = 1
)
SELECT filename, if(fault IS NULL, 'read', 'failed') AS status,
       if(fault IS NULL, coalesce(lines, 0), 0) AS row_count,
       fault, line_number, byte_offset, column_name
FROM (SELECT DISTINCT filename FROM trip_file_lines)
LEFT JOIN (SELECT filename, count(*) AS lines FROM judged GROUP BY ALL) USING (filename)
LEFT JOIN first_faults USING (filename)"""

_METERED_ROWS = union(
    f"""SELECT filename, fault IS NULL AS sound, {service.pickup} AS pickup,
               if(sound, {cents("total_amount")}, NULL) AS amount
        FROM ({build_typed_lines_sql(service, extra_fields=True)})"""
    for service in METERED_SERVICES
)

CATALOG_MONTHLY_FILES = f"""
SELECT replace(split_part(filename, '.', 1), '-', '_') || '_ext' AS table_name,
       count(*) FILTER (sound) AS sound_rows, count(*) FILTER (NOT sound) AS error_rows,
       min(pickup) FILTER (sound) AS first_pickup, max(pickup) FILTER (sound) AS last_pickup,
       {total("amount")} AS total_amount
FROM (SELECT DISTINCT filename FROM trip_file_lines WHERE filename NOT LIKE 'fhv%')
LEFT JOIN ({_METERED_ROWS}) USING (filename) GROUP BY 1"""

READ_CSV_TYPED = f"""
SELECT *, count(fault) OVER (PARTITION BY filename) > 0 AS file_refused
FROM ({build_typed_lines_sql(YELLOW)})"""

READ_CSV_GZIP = f"""
SELECT * EXCLUDE (fault, line_bytes) FROM ({build_typed_lines_sql(GREEN)}) WHERE fault IS NULL"""

READ_CSV_STRINGS = build_typed_lines_sql(FHV, dict.fromkeys(FHV.columns, "string"))

_LENIENT_VALUES = ", ".join(
    parse_as_type(f"nullif(fields[{i}], '')", dtype) + f" AS {name}"
    for i, (name, dtype) in enumerate(FHV.columns.items(), start=1)
)

READ_CSV_LENIENT = f"""
SELECT filename, {_LENIENT_VALUES} FROM ({SPLIT_LINES})
WHERE is_data AND service = 'fhv' AND len(fields) <= 7"""

EXTERNAL_CSV_TABLE = build_typed_lines_sql(GREEN, extra_fields=True)

READ_LINES_WITH_FILENAME = """
SELECT replace(filename, '.gz', '') AS filename, line_bytes FROM trip_file_lines
WHERE filename LIKE 'yellow%' AND line_no > 1 AND octet_length(line_bytes) > 0"""

READ_PARQUET = "SELECT * FROM yellow_tripdata"

WRITE_PARQUET = "SELECT * FROM fhv_tripdata"

COUNT_PRODUCTS_PER_DOCUMENT = """
SELECT doc_id,
       CASE json_type(items)
           WHEN 'NULL' THEN 0
           WHEN 'ARRAY' THEN len(list_filter(json_type(items, '$[*]'), lambda t: t = 'OBJECT'))
       END AS products
FROM (
    SELECT doc_id, try_cast(body AS JSON) AS page,
           CASE json_type(page)
               WHEN 'ARRAY' THEN page
               WHEN 'OBJECT' THEN coalesce(json_extract(page, '$.products'), 'null')
           END AS items
    FROM product_documents
)"""

WRITE_JSON = "SELECT * FROM fhv_tripdata"

WRITE_JDBC = "SELECT * FROM archive_tripdata"
