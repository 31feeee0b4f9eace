"""Register serving tables in the Spark catalog so they can be queried by name in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from leaselake.operators.sets import union_by_name
from leaselake.schema import SERVING_TABLES, to_ddl
from leaselake.sources import folders
from leaselake.sources.partitioned import PartitionedTable

# Marker file that identifies directories created by `set_up`.
_OWNERSHIP_MARKER = "_MADE_BY_SET_UP"


class ServingCatalog:
    """A database containing the history and both ranking tables, partitioned by `ingested_at`.

    Directory names match those used by `Lake`, so a lake root can be used as the `location`.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        # The catalog would otherwise resolve a relative path against its warehouse directory.
        self.location = folders.qualify_path(spark, location)

    def table(self, name: str) -> DataFrame:
        """Return the named serving table."""
        return self.spark.table(self._qualified(name))

    def root(self) -> str:
        """Return the tables' root directory: `location`, or a subdirectory of it after a reset."""
        reset_count = self._count_resets()
        return f"{self.location}/reset={reset_count}" if reset_count else self.location

    def set_up(self, reset: bool = False) -> None:
        """Create the database and tables if missing and recover partitions. No data is deleted.

        A reset drops the tables and recreates them empty under a new `root`, and works in any
        session. Old files are left to the storage retention policy. Resetting raises ValueError if
        a table directory wasn't created by `set_up`, because the jobs that populate it would keep
        writing to a location the catalog no longer reads.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": _quote_identifier(self.database), "location": self.location},
        )
        if reset:
            self._start_anew()
        for name, schema in SERVING_TABLES.items():
            table_path = f"{self.root()}/{name}"
            if not folders.exists(self.spark, table_path):
                folders.touch(self.spark, f"{table_path}/{_OWNERSHIP_MARKER}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(schema)}) USING parquet "
                "PARTITIONED BY (ingested_at) LOCATION :folder",
                {"name": self._qualified(name), "folder": table_path},
            )
            self.spark.catalog.recoverPartitions(self._qualified(name))

    def replace_days(self, name: str, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, leaving other partitions unchanged."""
        table_path = self._details(name)["Location"]
        table = PartitionedTable(
            self.spark, table_path, SERVING_TABLES[name], ("ingested_at",)
        )
        table.copy_from(df)
        self.spark.catalog.recoverPartitions(self._qualified(name))

    def column_report(self) -> DataFrame:
        """Return the data type, row count and non-null count for every column of every table."""
        reports = []
        for name in SERVING_TABLES:
            table = self.table(name)
            column_stats = [
                struct(
                    lit(column).alias("column_name"),
                    lit(dtype).alias("data_type"),
                    count("*").alias("n_rows"),
                    count(column).alias("n_filled"),
                )
                for column, dtype in table.dtypes
            ]
            stats_df = table.agg(array(*column_stats).alias("columns"))
            reports.append(
                stats_df.select(lit(name).alias("table_name"), inline("columns"))
            )
        return union_by_name(*reports)

    def _count_resets(self) -> int:
        reset_numbers = folders.list_partition_values(
            self.spark, self.location, "reset"
        )
        return max(map(int, reset_numbers), default=0)

    def _start_anew(self) -> None:
        for name in SERVING_TABLES:
            table_path = f"{self.root()}/{name}"
            is_owned = folders.exists(self.spark, f"{table_path}/{_OWNERSHIP_MARKER}")
            if not is_owned and folders.exists(self.spark, table_path):
                raise ValueError(
                    f"the catalog doesn't own the files of {name}; use a new location"
                )
        for name in SERVING_TABLES:
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)",
                {"name": self._qualified(name)},
            )
        folders.touch(
            self.spark,
            f"{self.location}/reset={self._count_resets() + 1}/{_OWNERSHIP_MARKER}",
        )

    def _details(self, name: str) -> dict[str, str]:
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": self._qualified(name)}
        )
        return {row.col_name: row.data_type for row in details_df.collect()}

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
