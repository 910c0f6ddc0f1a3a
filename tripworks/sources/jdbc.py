"""Read and write relational database tables over JDBC."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tripworks.schemas import Columns, to_ddl
from tripworks.session import is_single_process, create_local_dataframe
from tripworks.sources import filesystem, scratch

URL_CONFIG_KEY = "spark.tripworks.jdbc.url"

_STRING_KEY_TYPE = "VARCHAR(64)"
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database, with connection and batch size limits to cap the load from Spark."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 100_000

    def replace(self, rows: DataFrame, table: str, keys: Collection[str] = ()) -> None:
        """Recreate a table with the DataFrame's schema and write each row exactly once.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        This is detected by checking the table's row count, and the table is then rewritten.
        """
        with scratch.cached(rows) as cached_df:
            expected_count = cached_df.count()
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self.write(cached_df, table, "overwrite", keys)
                count_query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
                if (
                    self.read(rows.sparkSession, count_query).first()[0]
                    == expected_count
                ):
                    return
        raise RuntimeError(
            f"{table} doesn't hold the {expected_count} rows that were written to it"
        )

    def write(
        self, rows: DataFrame, table: str, mode: str, keys: Collection[str] = ()
    ) -> None:
        """Write rows in parallel batches using the given Spark save mode.

        `keys` names short string columns, such as hashes. They are created as bounded VARCHARs so
        that any database can index them.
        """
        options = {"batchsize": self.batch_size, "numPartitions": self.max_connections}
        if keys:
            options["createTableColumnTypes"] = to_ddl(
                dict.fromkeys(keys, _STRING_KEY_TYPE)
            )
        rows.write.options(**options).jdbc(self.url, table, mode, dict(self.properties))

    def ensure_table(
        self,
        spark: SparkSession,
        table: str,
        columns: Columns,
        hash_column: str,
        *,
        unique: bool,
    ) -> None:
        """Create a table and an index on `hash_column`, skipping whichever already exists."""
        self.write(
            create_local_dataframe(spark, [], columns), table, "ignore", [hash_column]
        )
        with self.transaction(spark) as statement:
            metadata = statement.getConnection().getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            identifier = (
                table.lower() if metadata.storesLowerCaseIdentifiers() else identifier
            )
            schema, _, name = identifier.rpartition(".")
            indexes = metadata.getIndexInfo(None, schema or None, name, unique, True)
            while indexes.next():
                if indexes.getString("COLUMN_NAME") == hash_column:
                    return
            index_type = "UNIQUE INDEX" if unique else "INDEX"
            statement.execute(
                f"CREATE {index_type} {name}_key ON {table} ({self.quoted(spark, hash_column)})"
            )

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if `split_by` names a timestamp column to partition on."""
        predicates = self._time_slices(spark, table, split_by) if split_by else None
        reader = spark.read.options(preferTimestampNTZ=True, fetchsize=self.batch_size)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name with the JDBC dialect that Spark used to create the table."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _time_slices(
        self, spark: SparkSession, table: str, time_column: str
    ) -> list[str] | None:
        """Return predicates that split a table into date ranges with similar row counts.

        Spark's built-in partitioning uses equal-width ranges, so a few outlier timestamps would put
        all other rows in one partition. Daily row counts from the database avoid that skew.
        """
        column = self.quoted(spark, time_column)
        date_expr = f"CAST({column} AS DATE)"
        query = f"(SELECT {date_expr} AS d, COUNT(*) AS n FROM {table} GROUP BY {date_expr}) days"
        daily_counts = sorted(self.read(spark, query).dropna().collect())
        rows_per_partition = (
            sum(row_count for _, row_count in daily_counts) / self.max_connections
        )
        bounds = []
        cumulative_count = 0
        for day, row_count in daily_counts:
            if cumulative_count >= rows_per_partition * (len(bounds) + 1):
                bounds.append(f"{{ts '{day} 00:00:00'}}")
            cumulative_count += row_count
        if not bounds:
            return None
        range_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *range_predicates,
            f"{column} >= {bounds[-1]}",
        ]


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.tripworks.jdbc.url`.

    If that is unset, a single-process session gets a new in-memory Derby database, which needs no
    server and is not visible to other processes. It is dropped along with the scratch directories.
    """
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return Database(url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    log_path = (
        filesystem.get_filesystem_and_path(
            spark, scratch.generate_temp_path(spark, "derby-log")
        )[1]
        .toUri()
        .getPath()
    )
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", log_path)
    url = f"jdbc:derby:memory:{scratch.new_name('tripworks')}"

    def drop_database() -> None:
        # Derby reports even a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

    scratch.register_database_cleanup(url, drop_database)
    return Database(f"{url};create=true")
