"""Bulk loads into, and parallel reads from, a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from remitwatch.sources.scratch import create_scratch_folder

URL_SETTING = "spark.remitwatch.jdbc.url"

BATCH_SIZE = 10_000

# SQL templates, by URL prefix, for databases that support renaming a table within a transaction.
_RENAME_TABLE_TEMPLATES = {
    "jdbc:postgresql:": "ALTER TABLE {} RENAME TO {}",
    "jdbc:derby:": "RENAME TABLE {} TO {}",
}
# Databases that can roll back a TRUNCATE. Others fall back to DELETE, which is slower.
_SAFE_TRUNCATE_URL_PREFIXES = ("jdbc:postgresql:", "jdbc:sqlserver:", "jdbc:derby:")
# JDBC metadata fields that describe a column definition.
_COLUMN_METADATA_FIELDS = (
    "COLUMN_NAME",
    "TYPE_NAME",
    "COLUMN_SIZE",
    "DECIMAL_DIGITS",
    "NULLABLE",
    "COLUMN_DEF",
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including a connection limit. The URL must be reachable from every executor.

    Disable ``swap_by_rename`` if target tables have triggers or check constraints, which JDBC metadata does not expose.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    swap_by_rename: bool = True

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, fetchsize=BATCH_SIZE, **self.properties
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            "url": self.url,
            "batchsize": BATCH_SIZE,
            "numPartitions": self.max_connections,
        }
        return (
            df.write.format("jdbc").mode("append").options(**options, **self.properties)
        )

    def quoted(self, spark: SparkSession, name: str) -> str:
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(name)
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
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


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to a new embedded one in local mode.

    The fallback uses the Derby engine bundled with Spark, which runs in-process and opens no port.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    folder = urlsplit(create_scratch_folder(spark, "derby"), scheme="file")
    if (
        spark.sparkContext.master.partition("[")[0] != "local"
        or folder.scheme != "file"
    ):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder.path}/derby.log")
    return Database(f"jdbc:derby:{folder.path}/database;create=true")


def write_jdbc(df: DataFrame, database: Database, table: str) -> None:
    """Overwrite a database table, creating it if needed. ``df`` must not contain duplicate rows.

    Executors write to a staging table in parallel, using the database's unbounded text type for strings. A single
    transaction then replaces the target, so a failed load leaves the existing rows intact. The staging table is renamed
    if the database supports it and the target has no customizations; otherwise rows are copied with INSERT ... SELECT.
    """
    spark = df.sparkSession
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    row_count, *max_lengths = df.agg(
        F.count("*"), *(F.max(F.octet_length(name)) for name in string_columns)
    ).first()
    database.writer(df.limit(0)).save(dbtable=table)

    # Database collations may ignore case or trailing spaces; the row hash keeps such rows distinct.
    staging_df = df.withColumn("fingerprint", F.xxhash64(*df.columns))
    quoted_columns = {name: database.quoted(spark, name) for name in staging_df.columns}
    rename_template = next(
        (
            sql
            for prefix, sql in _RENAME_TABLE_TEMPLATES.items()
            if database.url.startswith(prefix)
        ),
        None,
    )
    database.writer(staging_df.limit(0)).save(dbtable=staging_table, mode="error")
    try:
        database.writer(staging_df).save(dbtable=staging_table)
        with database.transaction(spark) as statement:
            # A task retried after committing leaves duplicate rows in the staging table.
            counts_match = _count(statement, staging_table) == row_count
            if (
                counts_match
                and rename_template
                and database.swap_by_rename
                and _can_swap_by_rename(statement, table, staging_table)
            ):
                statement.executeUpdate(
                    f"ALTER TABLE {staging_table} DROP COLUMN {quoted_columns['fingerprint']}"
                )
                statement.executeUpdate(f"DROP TABLE {table}")
                statement.executeUpdate(
                    rename_template.format(staging_table, table.rpartition(".")[2])
                )
                return
            varchar_types = {
                name: f"VARCHAR({length or 1})"
                for name, length in zip(string_columns, max_lengths, strict=True)
            }
            source = (
                staging_table
                if counts_match
                else _select_distinct_sql(staging_table, quoted_columns, varchar_types)
            )
            columns = ", ".join(quoted_columns[name] for name in df.columns)
            clear_command = (
                "TRUNCATE TABLE"
                if database.url.startswith(_SAFE_TRUNCATE_URL_PREFIXES)
                else "DELETE FROM"
            )
            statement.executeUpdate(f"{clear_command} {table}")
            inserted_count = statement.executeLargeUpdate(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source}"
            )
            if inserted_count != row_count:
                raise RuntimeError(
                    f"{inserted_count} rows reached {table} instead of {row_count}"
                )
            statement.executeUpdate(f"DROP TABLE {staging_table}")
    except BaseException:
        with database.transaction(spark) as statement:
            statement.executeUpdate(f"DROP TABLE {staging_table}")
        raise


def _can_swap_by_rename(statement, table: str, staging_table: str) -> bool:
    """Check that the target has the staging table's data columns and grants, and no keys, indexes or dependent views."""
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    normalize_case = str.upper if metadata.storesUpperCaseIdentifiers() else str.lower

    def describe_table(name: str) -> tuple[list, ...]:
        schema, _, table_name = normalize_case(name).rpartition(".")
        identifier = (None, schema or connection.getSchema(), table_name)
        return (
            _fetch_rows(
                metadata.getColumns(*identifier, "%"), *_COLUMN_METADATA_FIELDS
            ),
            _fetch_rows(metadata.getImportedKeys(*identifier), "FK_NAME"),
            _fetch_rows(
                metadata.getTablePrivileges(*identifier), "GRANTEE", "PRIVILEGE"
            ),
            _fetch_rows(metadata.getIndexInfo(*identifier, False, True), "INDEX_NAME"),
        )

    staging_columns, *staging_metadata = describe_table(staging_table)
    if not staging_columns or describe_table(table) != (
        staging_columns[:-1],
        *staging_metadata,
    ):
        return False
    # Detect dependent objects with a trial DROP, which the database rejects if there are any.
    savepoint = connection.setSavepoint()
    try:
        statement.executeUpdate(f"DROP TABLE {table}")
    except Py4JJavaError:
        return False
    finally:
        connection.rollback(savepoint)
    return True


def _fetch_rows(result_set, *columns: str) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(name) for name in columns))
    result_set.close()
    return rows


def _count(statement, table: str) -> int:
    return int(
        _fetch_rows(
            statement.executeQuery(f"SELECT COUNT(*) AS total FROM {table}"), "total"
        )[0][0]
    )


def _select_distinct_sql(
    table: str, quoted_columns: Mapping[str, str], varchar_types: Mapping[str, str]
) -> str:
    """Build a SELECT DISTINCT subquery. Strings are cast because they may be staged as CLOBs, which are not comparable."""
    select_exprs = (
        (
            f"CAST({column} AS {varchar_types[name]}) AS {column}"
            if name in varchar_types
            else column
        )
        for name, column in quoted_columns.items()
    )
    return f"(SELECT DISTINCT {', '.join(select_exprs)} FROM {table}) d"


def read_jdbc(
    spark: SparkSession, database: Database, table: str, partition_column: str
) -> DataFrame:
    """Read a database table over parallel connections, range-partitioned on a numeric or date column."""
    quoted_column = database.quoted(spark, partition_column)
    bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
    lower_bound, upper_bound = database.reader(spark).load(query=bounds_query).first()
    if lower_bound == upper_bound:
        return database.reader(spark).load(dbtable=table)
    partition_options = {
        "partitionColumn": partition_column,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
    }
    return database.reader(spark).load(
        dbtable=table, numPartitions=database.max_connections, **partition_options
    )
