"""Reading the raw feeds with their declared schemas.

A feed is read with an explicit schema, never inferred. Before reading, the
file's own schema (from the Parquet footers, no data scan) is compared with the
declaration, so a missing column or a column stored with another type is an
error rather than a column of NULLs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.schemas import RAW_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A feed's stored columns differ from its declared schema."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampNTZType):
        # Parquet timestamps without a zone are read back as either kind depending on writer flags.
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(got, field.dataType):
            problems.append(
                f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


#: Files whose columns were found right in this process; a table that is loaded again only has its new files checked.
_CHECKED: set[tuple[str, str]] = set()


def _stored_columns(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """One file for each schema that the Parquet footers hold; footers are read many at a time."""
    jvm = spark.sparkContext._jvm
    path, address = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI  # looked up once: every name is a call to the JVM
    settings = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    settings.setInt("parquet.metadata.read.parallelism", 64)
    store = path(address(files[0])).getFileSystem(settings)
    found = jvm.java.util.ArrayList()
    for file in files:
        found.add(store.getFileStatus(path(address(file))))
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(settings, found, True)
    return {f.getParquetMetadata().getFileMetaData().getSchema().toString(): f.getFile().toString() for f in footers}


def check_files(spark: SparkSession, files: list[str], declared: T.StructType, name: str) -> None:
    """``check_schema`` for every file of a table.

    Spark takes a table's schema from one file and reads columns that another
    file lacks as NULLs. Of files with the same schema in their footers one is compared
    with the declaration.
    """
    new = [file for file in files if (name, file) not in _CHECKED]
    if len(files) < 2 or not new:
        return
    for file in _stored_columns(spark, new).values():
        check_schema(spark.read.parquet(file).schema, declared, f"{name}: {os.path.basename(file)}")
    _CHECKED.update((name, file) for file in new)


def table_path(base: str, name: str) -> str:
    """Location of one table under a folder of ``<name>.parquet`` files or folders."""
    return os.path.join(base, f"{name}.parquet")


def load_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one feed with its declared schema, failing on a schema mismatch."""
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        check_schema(stored.schema, declared, name)
        check_files(spark, stored.inputFiles(), declared, name)
    df = spark.read.schema(declared).format(fmt).load(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass(frozen=True)
class RawTables:
    """The raw feeds of one data set, read lazily with declared schemas."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, name, table_path(self.base, name))

    @property
    def shipments(self) -> DataFrame:
        return self.table("shipments")

    @property
    def shipment_events(self) -> DataFrame:
        return self.table("shipment_events")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def warehouses(self) -> DataFrame:
        return self.table("warehouses")

    @property
    def delivery_agents(self) -> DataFrame:
        return self.table("delivery_agents")

    @property
    def order_assignments(self) -> DataFrame:
        return self.table("order_assignments")

    def all(self) -> dict[str, DataFrame]:
        """The five feeds that the cleaning job reads."""
        return {name: self.table(name) for name in RAW_TABLES}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count`` (repeats and NULL rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
