"""The warehouse: a folder of tables, optionally registered as a database in Spark's catalog."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table, TableSpec


class Warehouse:
    """Storage for output tables, streaming checkpoints and job progress metadata.

    The folder holds all state, so a new session can resume from it. With a `database` name
    the tables are also registered in the catalog, for SQL users and dashboards.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.root = Folder(spark, folder).qualified()
        self.database = database
        if database:
            location = _quote_sql_string(self.root.path)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing: create it if absent and finish any interrupted rewrite."""
        table = Table(self.root, spec, self._refresh)
        table.folder.create()
        if self.database and not self.spark.catalog.tableExists(self._name(spec.name)):
            self._declare(table)
        table.finish_interrupted_rewrite()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's stored rows without creating or modifying it."""
        return Table(self.root, spec, self._refresh).stored()

    def rebuild(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Create a table if absent, overwrite it with `df` and return its new contents."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def offer_view(self, name: str, spec: TableSpec, query: str) -> DataFrame:
        """Register `query`, which references its input as `{table}`, as a view and return its rows.

        Without a database, this creates a session-scoped temporary view.
        """
        df = self.spark.sql(query, table=self.read(spec))
        if self.database:
            view_sql = query.format(table=self._name(spec.name))
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(name)} AS {view_sql}")
        else:
            df.createOrReplaceTempView(name)
        return df

    def progress(self, job_name: str) -> Folder:
        """Return the folder that holds a job's progress metadata."""
        return self.root / f"_progress/{job_name}"

    def _declare(self, table: Table) -> None:
        spec = table.spec
        partitions = ", ".join(spec.partition_columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(spec.name)} ({spec.stored_columns}) "
            f"USING parquet {f'PARTITIONED BY ({partitions})' if partitions else ''} "
            f"LOCATION {_quote_sql_string(table.folder.path)}"
        )
        if table.folder.names():
            self._refresh(table)

    def _refresh(self, table: Table, load_id: str | None = None) -> None:
        """Sync the catalog. After a load, add its partitions without listing earlier loads."""
        if not self.database:
            return
        name = self._name(table.spec.name)
        if load_id and (new_partitions := table.partitions_of_load(load_id)):
            partition_specs = (
                ", ".join(f"{c} = {_quote_sql_string(v)}" for c, v in partition.items())
                for partition in new_partitions
            )
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        elif table.spec.partition_columns:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(name)

    def _name(self, table_name: str) -> str:
        return f"`{self.database}`.`{table_name}`"


def scratch_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """Create an empty warehouse on shared storage that is deleted when the application exits.

    Jobs fall back to one when no warehouse is given, which makes such a call a dry run.
    """
    return Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse").discard_at_exit().path,
        database,
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
