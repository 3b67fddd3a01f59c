"""Parallel JDBC reads and writes for replicas of store tables in a relational database.

Timestamps are stored as UTC strings with microsecond precision and tag arrays as JSON, so neither depends on the
database's types or time zone. SQL has no NaN or infinity; such scores are stored as null and recorded in
``non_finite``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    to_json,
    when,
)

from sharechatter import files
from sharechatter.functions.times import format_utc_time
from sharechatter.schemas import Columns
from sharechatter.scratch import is_single_machine, scratch_path, scratch_scope, stage
from sharechatter.session import get_settings_by_prefix
from sharechatter.sources.tables import TableSpec

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.sharechatter.jdbc."

_WRITE_ATTEMPTS = 3
_ROWS_PER_FETCH = 10_000
_NON_FINITE = "non_finite"
_NUMBER_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
}

# Per dialect: the identifier quote character and the unbounded text type.
_DIALECTS = {
    "derby": ('"', "CLOB"),
    "mysql": ("`", "LONGTEXT CHARACTER SET utf8mb4"),
    "postgresql": ('"', "TEXT"),
}

# Per dialect: the SQL template that updates target t from source s, and the qualifier for columns in SET.
_UPDATES = {
    "derby": (
        "MERGE INTO {table} t USING {source} s ON {match} WHEN MATCHED AND {guard} THEN UPDATE SET {values}",
        "",
    ),
    "mysql": (
        "UPDATE {table} t JOIN {source} s ON {match} SET {values} WHERE {guard}",
        "t.",
    ),
    "postgresql": (
        "UPDATE {table} t SET {values} FROM {source} s WHERE {match} AND {guard}",
        "",
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC ``url``, connection ``properties`` such as user and password, and a connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Build a Database from the ``spark.sharechatter.jdbc.*`` settings, or return None if ``url`` is not set."""
        settings = get_settings_by_prefix(spark, SETTING_PREFIX)
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded Derby database in local mode."""
    if configured := Database.from_settings(spark):
        yield configured
        return
    scheme, _, db_path = files.to_absolute_path(
        spark, scratch_path(spark, "database")
    ).partition(":")
    if not (is_single_machine(spark) and scheme == "file"):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that every executor can reach."
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    try:
        yield Database(f"jdbc:derby:{db_path};create=true")
    finally:
        # Derby reports a clean shutdown as an error.
        with suppress(Py4JJavaError), _connection(
            spark, Database(f"jdbc:derby:{db_path};shutdown=true")
        ):
            pass


def build_create_statement(database: Database, spec: TableSpec) -> str:
    """Build the CREATE TABLE statement, including the primary key."""
    quote, text_type = _dialect(database)
    column_defs = [
        f"{quote}{name}{quote} {_NUMBER_TYPES.get(data_type, text_type)}{' NOT NULL' if name in spec.keys else ''}"
        for name, data_type in _stored_columns(spec).items()
    ]
    return f"CREATE TABLE {spec.name} ({', '.join(column_defs)}, PRIMARY KEY ({_quoted_key(database, spec)}))"


def ensure_table(spark: SparkSession, database: Database, spec: TableSpec) -> None:
    """Create the table if it does not exist."""
    with _connection(spark, database) as connection:
        metadata = connection.getMetaData()
        name = spec.name.upper() if metadata.storesUpperCaseIdentifiers() else spec.name
        if not metadata.getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        ).next():
            connection.createStatement().executeUpdate(
                build_create_statement(database, spec)
            )


def write_jdbc(rows: DataFrame, database: Database, spec: TableSpec) -> None:
    """Insert rows whose key is not yet in the table. Existing rows are never updated.

    Each task is one transaction. A task that is lost after committing would hit a primary key violation when
    Spark retries it, so the missing keys are recomputed after each failed attempt.
    """
    spark = rows.sparkSession
    ensure_table(spark, database, spec)
    for attempt in range(1, _WRITE_ATTEMPTS + 1):
        try:
            with scratch_scope():
                new_rows = rows.join(
                    _stored_keys(spark, database, spec), list(spec.keys), "left_anti"
                )
                partitioned = new_rows.repartitionByRange(
                    database.connections, *spec.keys
                ).sortWithinPartitions(*spec.keys)
                _encode(partitioned, spec).write.jdbc(
                    database.url, spec.name, "append", dict(database.properties)
                )
            return
        except Py4JJavaError:
            if attempt == _WRITE_ATTEMPTS:
                raise
            log.warning(
                "Loading %s failed; continuing with the rows that are still missing.",
                spec.name,
            )


def update_where_null(
    rows: DataFrame,
    database: Database,
    spec: TableSpec,
    columns: list[str],
    while_null: str,
) -> int:
    """Update ``columns`` from ``rows`` where the target's ``while_null`` column is null; return the updated row count.

    ``rows`` must have the full table schema. They are loaded in parallel into a staging table and then applied
    with a single atomic statement.
    """
    spark = rows.sparkSession
    staging_spec = replace(spec, name=f"{spec.name}_{uuid.uuid4().hex[:12]}")
    ensure_table(spark, database, staging_spec)
    try:
        write_jdbc(rows, database, staging_spec)
        return _execute(
            spark,
            database,
            build_update_statement(
                database, spec, staging_spec.name, columns, while_null
            ),
        )
    finally:
        _execute(spark, database, f"DROP TABLE {staging_spec.name}")


def build_update_statement(
    database: Database,
    spec: TableSpec,
    source: str,
    columns: list[str],
    while_null: str,
) -> str:
    """Build the SQL that updates ``columns`` by key from the ``source`` table where ``while_null`` is null."""
    (quote, _), key = _dialect(database), _quoted_key(database, spec)
    template, prefix = _UPDATES[database.url.split(":")[1]]
    update_columns = [
        f"{quote}{name}{quote}"
        for name in _stored_columns(spec)
        if name in (*columns, _NON_FINITE)
    ]
    return template.format(
        table=spec.name,
        source=source,
        match=f"t.{key} = s.{key}",
        guard=f"t.{quote}{while_null}{quote} IS NULL",
        values=", ".join(f"{prefix}{name} = s.{name}" for name in update_columns),
    )


def count_non_null(
    spark: SparkSession, database: Database, spec: TableSpec, column: str
) -> tuple[int, int]:
    """Return the non-null count of ``column`` and the table's total row count."""
    quote, _ = _dialect(database)
    non_null_expr = f"COUNT(CASE WHEN {quote}{column}{quote} IS NOT NULL THEN 1 END)"
    counts_query = (
        f"(SELECT {non_null_expr} AS filled, COUNT(*) AS total FROM {spec.name}) counts"
    )
    return tuple(
        spark.read.jdbc(
            database.url, counts_query, properties=dict(database.properties)
        ).first()
    )


def read_jdbc(spark: SparkSession, database: Database, spec: TableSpec) -> DataFrame:
    """Read the table with the store's schema, using one key range of roughly equal row count per connection."""
    return _decode(_read_balanced_partitions(spark, database, spec), spec)


def read_external_table(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Columns,
    names: Mapping[str, str],
) -> DataFrame:
    """Read ``columns`` from a table written by another application. The first column must be its integer key.

    ``names`` maps output column names to source column names where they differ. Matching is case-insensitive, and
    a missing column raises ``ValueError``.
    """
    table_df = spark.read.jdbc(
        database.url, table, properties=dict(database.properties)
    )
    available_columns = {name.lower(): name for name in table_df.columns}
    source_columns = {
        name: available_columns.get(names.get(name, name).lower()) for name in columns
    }
    if missing := [
        names.get(name, name)
        for name, source in source_columns.items()
        if source is None
    ]:
        raise ValueError(f"The table {table} lacks these columns: {', '.join(missing)}")
    df = _read_balanced_partitions(
        spark,
        database,
        TableSpec(table, columns, (next(iter(source_columns.values())),)),
    )
    return df.selectExpr(
        *(
            f"CAST(`{source_columns[name]}` AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def _read_balanced_partitions(
    spark: SparkSession, database: Database, spec: TableSpec
) -> DataFrame:
    fractions = [
        index / database.connections for index in range(1, database.connections)
    ]
    quantiles = (
        _stored_keys(spark, database, spec).approxQuantile(
            spec.keys[0], fractions, 0.01
        )
        if fractions
        else []
    )
    predicates = _build_range_predicates(
        _quoted_key(database, spec), [int(quantile) for quantile in quantiles]
    )
    return _read_ranges(spark, database, spec, predicates)


def _execute(spark: SparkSession, database: Database, statement: str) -> int:
    with _connection(spark, database) as connection:
        return connection.createStatement().executeUpdate(statement)


@contextmanager
def _connection(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection
    finally:
        connection.close()


def _stored_keys(spark: SparkSession, database: Database, spec: TableSpec) -> DataFrame:
    """Return the table's keys, materialized so that reading the table never overlaps a write to it."""
    key = _quoted_key(database, spec)
    properties = dict(database.properties)
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {spec.name}) ends"
    )
    low, high = spark.read.jdbc(
        database.url, bounds_query, properties=properties
    ).first()
    if low is None:
        return spark.range(0).toDF(*spec.keys).filter("false")
    split_points = [
        low + (high - low) * index // database.connections
        for index in range(1, database.connections)
    ]
    return stage(
        _read_ranges(
            spark, database, spec, _build_range_predicates(key, split_points)
        ).select(*spec.keys)
    ).rows


def _read_ranges(
    spark: SparkSession, database: Database, spec: TableSpec, ranges: list[str]
) -> DataFrame:
    properties = {"fetchsize": str(_ROWS_PER_FETCH), **database.properties}
    return spark.read.jdbc(
        database.url, spec.name, predicates=ranges, properties=properties
    )


def _build_range_predicates(key: str, split_points: list[int]) -> list[str]:
    split_points = sorted(set(split_points))
    if not split_points:
        return ["1 = 1"]
    bounded_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(split_points)
    ]
    return [
        f"{key} < {split_points[0]}",
        *bounded_predicates,
        f"{key} >= {split_points[-1]}",
    ]


def _dialect(database: Database) -> tuple[str, str]:
    dialect = database.url.split(":")[1]
    if dialect not in _DIALECTS:
        raise ValueError(
            f"Unsupported database {dialect!r}; use one of {sorted(_DIALECTS)}."
        )
    return _DIALECTS[dialect]


def _quoted_key(database: Database, spec: TableSpec) -> str:
    quote, _ = _dialect(database)
    (key,) = spec.keys
    return f"{quote}{key}{quote}"


def _columns_of_type(spec: TableSpec, kind: str) -> list[str]:
    return [name for name in spec.columns if spec.columns[name] == kind]


def _stored_columns(spec: TableSpec) -> dict[str, str]:
    return (
        {**spec.columns, _NON_FINITE: "string"}
        if _columns_of_type(spec, "double")
        else dict(spec.columns)
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _encode(rows: DataFrame, spec: TableSpec) -> DataFrame:
    encoded = {
        name: format_utc_time(col(name), fraction=True)
        for name in _columns_of_type(spec, "timestamp")
    }
    encoded |= {name: to_json(name) for name in _columns_of_type(spec, "array<string>")}
    if double_columns := _columns_of_type(spec, "double"):
        values_by_column = map_from_arrays(lit(double_columns), array(*double_columns))
        non_finite_values = map_filter(
            values_by_column, lambda _, value: ~_is_finite(value)
        )
        encoded |= {
            name: when(_is_finite(col(name)), col(name)) for name in double_columns
        }
        encoded[_NON_FINITE] = nullif(to_json(non_finite_values), lit("{}"))
    return rows.withColumns(encoded).selectExpr(*_stored_columns(spec))


def _decode(encoded_df: DataFrame, spec: TableSpec) -> DataFrame:
    decoders = {
        "timestamp": "CAST(concat({0}, 'Z') AS TIMESTAMP)",
        "array<string>": "from_json({0}, 'array<string>')",
        "double": f"coalesce({{0}}, from_json({_NON_FINITE}, 'map<string, double>')['{{0}}'])",
    }
    return encoded_df.selectExpr(
        *(
            f"{decoders.get(data_type, '{0}').format(name)} AS {name}"
            for name, data_type in spec.columns.items()
        )
    )
