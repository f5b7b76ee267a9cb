"""Warehouse tables in a relational database, accessed over JDBC.

Executors write each batch in parallel to a dedicated staging table. A single transaction then applies it to the
target table, so the batch becomes visible atomically. Batches for multiple tables can share that transaction.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from shelfledger.operators.keyed import find_new_rows, validate_primary_key
from shelfledger.schemas import BIGINT, DAILY_PRICE_KEY, TableSpec
from shelfledger.session import is_local
from shelfledger.storage.scratch import create_scratch_folder

_JDBC_BATCH_SIZE = "10000"
_STAGED_AT = "staged_at"
_STAGED_ROW = "staged_row"
_SQLSTATE_DATABASE_DROPPED = "08006"

# A context manager that holds a batch in a staging table and yields the statements that apply it to the target table.
StagedChange = AbstractContextManager[list[str]]


class StandardSqlDialect:
    """Builds standard SQL statements compatible with Apache Derby."""

    jdbc_class = "org.apache.derby.jdbc.EmbeddedDriver"
    column_types = {
        "string": "CLOB",
        "string key": "VARCHAR(1024)",
        "double": "DOUBLE PRECISION",
        "timestamp_ntz": "TIMESTAMP",
    }

    def storable(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinity with null, since standard SQL supports neither."""
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        return df.withColumns(
            {name: when(F.abs(name) < math.inf, col(name)) for name in double_columns}
        )

    def create_table(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str],
        *,
        enforce_key: bool = True,
    ) -> str:
        dtypes = {column.name: column.dataType.simpleString() for column in schema}
        dtypes |= {name: "string key" for name in key if dtypes[name] == "string"}
        definitions = [
            f"{quote_identifier(name)} {self.column_types.get(dtype, dtype.upper())}"
            for name, dtype in dtypes.items()
        ]
        if key and enforce_key:
            definitions.append(f"PRIMARY KEY ({_column_list(key)})")
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def insert(self, target: str, staging: str, columns: Sequence[str]) -> str:
        return f"INSERT INTO {target} ({_column_list(columns)}) SELECT {_column_list(columns)} FROM {staging}"

    def upsert(
        self, target: str, staging: str, columns: Sequence[str], key: Sequence[str]
    ) -> str:
        updates = _assignments(columns, key, "s")
        matched_clause = f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else ""
        return (
            f"MERGE INTO {target} t USING {staging} s ON {_key_join_condition(key)} {matched_clause}"
            f"WHEN NOT MATCHED THEN INSERT ({_column_list(columns)}) VALUES ({_column_list(columns, 's.')})"
        )

    def delete_copies(self, staging: str, key: Sequence[str]) -> str:
        duplicate_condition = f"{_key_join_condition(key)} AND s.{quote_identifier(_STAGED_AT)} < t.{quote_identifier(_STAGED_AT)}"
        return f"DELETE FROM {staging} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {duplicate_condition})"


class PostgresDialect(StandardSqlDialect):
    """Builds SQL statements for PostgreSQL."""

    jdbc_class = "org.postgresql.Driver"
    column_types = StandardSqlDialect.column_types | {
        "string": "TEXT",
        "string key": "TEXT",
    }

    def storable(self, df: DataFrame) -> DataFrame:
        return df

    def upsert(
        self, target: str, staging: str, columns: Sequence[str], key: Sequence[str]
    ) -> str:
        updates = _assignments(columns, key, "EXCLUDED")
        action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
        return f"{self.insert(target, staging, columns)} ON CONFLICT ({_column_list(key)}) {action}"


DIALECTS = {"derby": StandardSqlDialect(), "postgresql": PostgresDialect()}


class Database:
    """A JDBC database client. ``connections`` limits the number of concurrent read or write tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        *,
        schema: str | None = None,
        connections: int = 8,
    ) -> None:
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"unsupported kind of database {dialect_name!r}; known kinds: {', '.join(DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self._sql = DIALECTS[dialect_name]
        self._properties = {"driver": self._sql.jdbc_class, **(properties or {})}
        self._schema = schema
        self._connections = connections

    def table_names(self) -> list[str]:
        names = []
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                None, self._schema or connection.getSchema(), "%", None
            )
            while tables.next():
                names.append(tables.getString("TABLE_NAME"))
        return names

    def create_table(self, spec: TableSpec) -> None:
        """Create the table, including its primary key, if it does not exist."""
        if spec.name not in self.table_names():
            self.execute(
                self._sql.create_table(self._name(spec.name), spec.schema, spec.key)
            )

    def is_empty(self, spec: TableSpec) -> bool:
        first_row_query = (
            f"SELECT 1 AS one FROM {self._name(spec.name)} FETCH FIRST ROW ONLY"
        )
        return self._numbers(f"SELECT COUNT(*) FROM ({first_row_query}) t") == [0]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first BIGINT column, with predicate pushdown."""
        table = self._name(spec.name)
        partition_column = quote_identifier(
            next(field.name for field in spec.schema if field.dataType == BIGINT)
        )
        lower_bound, upper_bound = self._numbers(
            f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {table}"
        )
        options = self._properties | {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
        }
        df = self.spark.read.jdbc(
            self.url,
            table,
            partition_column,
            lower_bound,
            upper_bound,
            self._connections,
            properties=options,
        )
        return df.select(*(df[name].alias(name, metadata={}) for name in spec.columns))

    @contextmanager
    def staged_append(self, spec: TableSpec, df: DataFrame) -> Iterator[list[str]]:
        """Stage an append. If the table has no primary key, rows get a surrogate key in the staging table."""
        keyed_df = (
            df
            if spec.key
            else df.withColumn(_STAGED_ROW, monotonically_increasing_id())
        )
        with self._staging_table(keyed_df, spec.key or [_STAGED_ROW]) as staging:
            yield [self._sql.insert(self._name(spec.name), staging, df.columns)]

    @contextmanager
    def staged_upsert(self, spec: TableSpec, df: DataFrame) -> Iterator[list[str]]:
        """Stage an upsert that inserts new keys and updates the supplied columns for existing keys."""
        with self._staging_table(df, spec.key) as staging:
            yield [
                self._sql.upsert(self._name(spec.name), staging, df.columns, spec.key)
            ]

    @contextmanager
    def staged_days(
        self, spec: TableSpec, df: DataFrame, date_ids: Collection[int]
    ) -> Iterator[list[str]]:
        """Stage an overwrite of the given dates, replacing rows from earlier attempts. Other dates are unaffected."""
        table = self._name(spec.name)
        date_ids_sql = ", ".join(str(int(date_id)) for date_id in date_ids)
        delete_statements = (
            [
                f"DELETE FROM {table} WHERE {quote_identifier('date_id')} IN ({date_ids_sql})"
            ]
            if date_ids
            else []
        )
        with self._staging_table(
            df.filter(col("date_id").isin(list(date_ids))), DAILY_PRICE_KEY
        ) as staging:
            yield [*delete_statements, self._sql.insert(table, staging, df.columns)]

    def absent_rows(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table at the time the result is evaluated."""
        return find_new_rows(df, self.read(spec), spec.key)

    def commit(self, *changes: StagedChange) -> None:
        """Stage the changes and apply them in one transaction. Staging tables are dropped even on failure."""
        with ExitStack() as stack:
            self.execute(
                *(
                    statement
                    for change in changes
                    for statement in stack.enter_context(change)
                )
            )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _staging_table(self, df: DataFrame, key: Sequence[str]) -> Iterator[str]:
        """Validate the key, write the rows to a new staging table and yield its name. The table is dropped on exit.

        A task that fails after committing is retried and writes its rows twice. These duplicates differ only in
        ``staged_at`` and are removed before yielding.
        """
        staging = self._name(f"staging_{uuid.uuid4().hex}")
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self._connections),
        }
        with create_scratch_folder(self.spark, "batch") as folder:
            batch = folder.write_table(self._sql.storable(df))
            validate_primary_key(batch, key, "the batch")
            timestamped_df = batch.withColumn(
                _STAGED_AT, expr("bigint(java_method('java.lang.System', 'nanoTime'))")
            )
            self.execute(
                self._sql.create_table(
                    staging, timestamped_df.schema, key, enforce_key=False
                )
            )
            try:
                timestamped_df.write.jdbc(
                    self.url, staging, "append", self._properties | options
                )
                if self._numbers(f"SELECT COUNT(*) FROM {staging}") != [batch.count()]:
                    self.execute(self._sql.delete_copies(staging, key))
                yield staging
            finally:
                self.execute(f"DROP TABLE {staging}")

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, mapping null to 0."""
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _name(self, table: str) -> str:
        return (
            f"{quote_identifier(self._schema)}.{quote_identifier(table)}"
            if self._schema
            else quote_identifier(table)
        )

    def _connect(self):
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self._properties.items():
            jdbc_properties.setProperty(name, value)
        # JARs passed to spark-submit are visible only to the context class loader.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self._properties["driver"])
        )
        return driver_class.newInstance().connect(self.url, jdbc_properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit.

    The database opens no port and is visible only to this process, so it requires local mode. On a cluster, use a
    ``Database`` that the executors can reach.
    """
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Database with a JDBC URL that they can"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise


def quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _column_list(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + quote_identifier(name) for name in columns)


def _key_join_condition(key: Sequence[str]) -> str:
    return " AND ".join(
        f"t.{quote_identifier(name)} = s.{quote_identifier(name)}" for name in key
    )


def _assignments(columns: Sequence[str], key: Sequence[str], source_alias: str) -> str:
    return ", ".join(
        f"{quote_identifier(name)} = {source_alias}.{quote_identifier(name)}"
        for name in columns
        if name not in key
    )
