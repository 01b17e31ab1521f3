"""Publish tables to a relational database over JDBC, with primary and foreign keys enforced.

Spark commits each partition of a JDBC write separately, so a failed job leaves a partial table
and a retried task may insert duplicates. Executors therefore write rows with unique ids to
staging tables, and a single database transaction inserts each row into its target exactly once.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentatlas import schemas
from rentatlas.operators.constraints import TableSpec
from rentatlas.storage.scratch import checkpointed, is_local

LoadBatch = Sequence[tuple[TableSpec, DataFrame]]

URL_SETTING = "spark.rentatlas.jdbcUrl"

# Read credentials from environment variables to keep them out of process lists, Spark config and shell history.
CREDENTIAL_ENV_VARS = {
    "user": "RENTATLAS_JDBC_USER",
    "password": "RENTATLAS_JDBC_PASSWORD",
}

_SQL_TYPES = {
    schemas.INT: "INTEGER",
    schemas.LONG: "BIGINT",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.INSTANT: "TIMESTAMP",
}

# Lengths are validated in code points before loading, but some databases count up to two code units per code point.
_CODE_UNITS_PER_CHARACTER = 2


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``properties`` holds the credentials; ``connections`` limits concurrent write tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(
        cls, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> "Database":
        """Return the database at ``url``, using credentials from environment variables."""
        credentials = {
            name: os.environ[var]
            for name, var in CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        return cls(spark, url, {**credentials, **(properties or {})})

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.rentatlas.jdbcUrl``, or an :meth:`embedded` one if it is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls.at(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for testing a load without a server. Requires a local session."""
        if not is_local(spark):
            raise ValueError(
                f"executors cannot reach an embedded database; set {URL_SETTING} to a shared one"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.method") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(spark, f"jdbc:derby:memory:rentatlas_{uuid.uuid4().hex};create=true")

    def replace(self, batch: LoadBatch) -> None:
        """Atomically overwrite the tables in ``batch``. Parent tables must be listed before their children."""
        with self._staged(batch) as session:
            for spec, _ in reversed(batch):
                session.execute(f"DELETE FROM {spec.name}")
            for spec, _ in batch:
                session.execute(session.insert_from_staging(spec))

    def add_missing(self, batch: LoadBatch) -> None:
        """Atomically insert rows with new primary keys, leaving existing rows unchanged."""
        with self._staged(batch) as session:
            for spec, _ in batch:
                key_condition = " AND ".join(
                    f"present.{name} = staged.{name}" for name in spec.primary_key
                )
                is_new = f"NOT EXISTS (SELECT 1 FROM {spec.name} present WHERE {key_condition})"
                session.execute(f"{session.insert_from_staging(spec)} WHERE {is_new}")

    def read(self, spec: TableSpec) -> DataFrame:
        columns = spec.schema.fieldNames()
        return self._query(f"SELECT {', '.join(columns)} FROM {spec.name}").toDF(
            *columns
        )

    def row_counts(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Return ``(table_name, stored_rows)`` for each table, pushing the counts down to the database."""
        count_queries = (
            f"SELECT CAST('{spec.name}' AS VARCHAR(128)) AS table_name, COUNT(*) AS stored_rows FROM {spec.name}"
            for spec in specs
        )
        counts_df = self._query(" UNION ALL ".join(count_queries)).toDF(
            "table_name", "stored_rows"
        )
        return counts_df.withColumn("stored_rows", F.col("stored_rows").cast("long"))

    def _query(self, sql: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.properties, url=self.url, query=sql)
            .load()
        )

    @contextmanager
    def _staged(self, batch: LoadBatch) -> Iterator["_Session"]:
        """Load the staging tables, create missing target tables and run the caller's statements in one transaction."""
        run_id = uuid.uuid4().hex[:12]
        try:
            for spec, df in batch:
                staging_df = df.select(
                    *spec.schema.fieldNames(),
                    F.monotonically_increasing_id().alias("row_id"),
                )
                writer = checkpointed(staging_df).write.option(
                    "numPartitions", self.connections
                )
                writer.jdbc(
                    self.url,
                    _staging_table_name(spec, run_id),
                    properties=dict(self.properties),
                )
            with closing(self._connect()) as connection:
                session = _Session(connection, run_id)
                with session.transaction():
                    for spec, _ in batch:
                        if not session.has_table(spec.name):
                            session.execute(create_table_sql(spec))
                with session.transaction():
                    yield session
        finally:
            with closing(self._connect()) as connection, (
                session := _Session(connection, run_id)
            ).transaction():
                for name in filter(
                    session.has_table,
                    (_staging_table_name(spec, run_id) for spec, _ in batch),
                ):
                    session.execute(f"DROP TABLE {name}")

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )


class _Session:
    """A ``java.sql.Connection`` wrapper for the statements that Spark's JDBC writer cannot issue."""

    def __init__(self, connection, run_id: str):
        self._connection = connection
        self._run_id = run_id
        self._metadata = connection.getMetaData()
        connection.setAutoCommit(False)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self._connection.rollback()
            raise
        self._connection.commit()

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def has_table(self, name: str) -> bool:
        stored_name = (
            name.upper() if self._metadata.storesUpperCaseIdentifiers() else name
        )
        namespace = (self._connection.getCatalog(), self._connection.getSchema())
        with closing(self._metadata.getTables(*namespace, stored_name, None)) as tables:
            while tables.next():
                if tables.getString("TABLE_NAME") == stored_name:
                    return True
        return False

    def insert_from_staging(self, spec: TableSpec) -> str:
        quote = self._metadata.getIdentifierQuoteString()
        columns = spec.schema.fieldNames()
        casts = ", ".join(
            f"CAST({quote}{name}{quote} AS {_sql_type(spec, name)}) AS {name}"
            for name in columns
        )
        dedup_query = f"SELECT DISTINCT {quote}row_id{quote}, {casts} FROM {_staging_table_name(spec, self._run_id)}"
        return f"INSERT INTO {spec.name} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM ({dedup_query}) staged"


def create_table_sql(spec: TableSpec) -> str:
    """Build a standard SQL ``CREATE TABLE`` statement with primary and foreign key constraints."""
    clauses = [
        f"{name} {_sql_type(spec, name)}{' NOT NULL' if name in spec.primary_key else ''}"
        for name in spec.schema.fieldNames()
    ]
    if spec.primary_key:
        clauses.append(f"PRIMARY KEY ({', '.join(spec.primary_key)})")
    clauses += [
        f"FOREIGN KEY ({key.column}) REFERENCES {key.parent.name} ({key.column})"
        for key in spec.foreign_keys
    ]
    return f"CREATE TABLE {spec.name} ({', '.join(clauses)})"


def _sql_type(spec: TableSpec, column: str) -> str:
    for key in spec.foreign_keys:
        if key.column == column:
            return _sql_type(key.parent, column)
    data_type = spec.schema[column].dataType
    return (
        f"VARCHAR({_CODE_UNITS_PER_CHARACTER * spec.max_lengths[column]})"
        if data_type == schemas.TEXT
        else _SQL_TYPES[data_type]
    )


def _staging_table_name(spec: TableSpec, run_id: str) -> str:
    return f"rentatlas_staging_{spec.name}_{run_id}"
