"""Tables that analysts query by name, stored in a folder of the caller's choice.

Spark's catalogue manages them: creating a table that exists fails, and dropping
one deletes its files.  Without a lasting catalogue, a later session registers them
again from their folders with :func:`attach`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NamedTables:
    """The tables of one database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    @classmethod
    def at(cls, spark: SparkSession, location: str, database: str) -> NamedTables:
        """A new database whose tables are stored below ``location``; fails if the name is taken."""
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{quoted}'")
        return cls(spark, database)

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def create(self, table: str, schema: T.StructType, partition: str | None = None) -> None:
        """Create an empty table, stored by the values of column ``partition`` if given; fails, and changes nothing, if it exists."""
        if partition:
            self.spark.createDataFrame([], schema).write.format("parquet").partitionBy(partition).saveAsTable(self._name(table))
        else:
            self.spark.catalog.createTable(self._name(table), source="parquet", schema=schema)

    def drop(self, table: str) -> None:
        """Remove a table with its files; a missing one is no error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows, their columns taken by name and converted to the table's types."""
        columns = [F.col(f.name).cast(f.dataType) for f in self.read(table).schema.fields]
        rows.select(*columns).write.insertInto(self._name(table))

    def drop_partitions(self, table: str, column: str, values: list[str]) -> None:
        """Remove all rows, with their files, whose partition ``column`` has one of ``values``; missing ones are no error."""
        quoted = [value.replace("\\", "\\\\").replace("'", "\\'") for value in values]
        if quoted:
            parts = ", ".join(f"PARTITION (`{column}` = '{value}')" for value in quoted)
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {parts}")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Store ``rows``, which may be read from the table, as its only content; the old files are deleted.

        A stop between the two leaves the rows in ``<table>_new``.
        """
        new = f"{table}_new"
        self.drop(new)
        self.create(new, self.read(table).schema)
        self.append(new, rows)
        self.drop(table)
        self.spark.sql(f"ALTER TABLE {self._name(new)} RENAME TO {self._name(table)}")


def attach(spark: SparkSession, location: str, database: str, schemas: dict[str, T.StructType]) -> NamedTables:
    """Register the tables stored below ``location`` by name, for a session whose catalogue doesn't know them.

    Files belong to who stored them: dropping such a table leaves them in place.
    """
    tables = NamedTables(spark, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in schemas.items():
        if not tables.exists(name):
            spark.catalog.createTable(tables._name(name), path=f"{location.rstrip('/')}/{name}", source="parquet", schema=schema)
    return tables
