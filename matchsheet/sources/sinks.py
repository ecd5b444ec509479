"""Publishing the star tables: CSV folders, a Spark catalog database, a JDBC database.

Executors write their partitions in parallel in every sink. Callers should run the integrity
reports first and publish only clean tables; ``publish_catalog`` refuses to replace the tables of
an existing database unless ``replace=True``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "﻿"

# An unquoted empty field is a null and a quoted one an empty text. The reader is told to read the
# former as a mark that no text holds.
CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = CSV | {"multiLine": True, "enforceSchema": True, "nullValue": "\x00null\x00", "emptyValue": ""}

# Parents before the tables that reference them.
LOAD_ORDER = ("tournament_dim", "team_dim", "player_dim", "roster_fact", "match_fact", "group_fact")


def write_csv_tables(tables: dict[str, DataFrame], root: str, bom: bool = True) -> dict[str, str]:
    """Overwrite one CSV folder per table under ``root``: header row, UTF-8, optional byte-order mark.

    The mark is written by prefixing the first header name with U+FEFF, which puts it at the very
    start of every part file; Spark's CSV reader drops it again on the way back in. Outer spaces,
    quotes, line breaks, nulls and empty texts all survive the way through a file.
    """
    paths = {}
    for name, df in tables.items():
        out = df
        if bom and df.columns:
            first = df.columns[0]
            out = df.withColumnRenamed(first, BOM + first)
        path = f"{root.rstrip('/')}/{name}"
        out.write.mode("overwrite").options(**CSV).csv(path)
        paths[name] = path
    return paths


def read_csv_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType | str]) -> dict[str, DataFrame]:
    """Read CSV folders written by :func:`write_csv_tables` back with declared schemas."""
    return {
        name: spark.read.schema(schema).options(**CSV_READ).csv(f"{root.rstrip('/')}/{name}")
        for name, schema in schemas.items()
    }


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                    location: str | None = None, replace: bool = False) -> list[str]:
    """Fully refresh the star tables of a catalog database, each typed and stored as Parquet.

    Every table is first written to a new folder below ``location`` (by default the warehouse), and
    only when all are written do the catalog's tables change over to it; so a failed write leaves the
    earlier tables whole. A table whose columns are the same is pointed to its new folder, so it is never
    missing in between. The earlier files stay where they are, for readers that still use them. Without
    ``replace=True`` an existing database is an error, so nothing is replaced by accident.
    """
    if spark.catalog.databaseExists(database) and not replace:
        raise ValueError(f"database {database} exists; pass replace=True to rebuild it")
    base = (location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}").rstrip("/")
    version = f"{base}/version-{uuid.uuid4().hex}"
    order = [n for n in LOAD_ORDER if n in tables] + [n for n in tables if n not in LOAD_ORDER]
    for name in order:
        tables[name].write.parquet(f"{version}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in order:
        full, columns = f"`{database}`.`{name}`", _ddl(tables[name].schema)
        if spark.catalog.tableExists(full) and _ddl(spark.table(full).schema) == columns:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}/{name}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION '{version}/{name}'")
    return [f"{database}.{name}" for name in order]


def load_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
              table_names: dict[str, str] | None = None, num_partitions: int | None = None,
              batch_size: int = 10_000) -> list[str]:
    """Append the star tables to a relational database over JDBC, parents first.

    Each table is appended in its own write (the database enforces its constraints); partitions
    are written in parallel, capped by ``num_partitions`` connections.
    """
    loaded = []
    for name in [n for n in LOAD_ORDER if n in tables]:
        df = tables[name]
        if num_partitions:
            df = df.coalesce(num_partitions)
        target = (table_names or {}).get(name, name)
        (df.write.mode("append").option("batchsize", batch_size)
         .jdbc(url=url, table=target, properties=properties))
        loaded.append(target)
    return loaded
