"""Data lake tables maintained by the daily jobs under a single root directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from leaselake.schema import (
    CLEANED_SCHEMA,
    FILE_POSITION_SCHEMA,
    HISTORY_SCHEMA,
    PAGE_POSITION_SCHEMA,
    RAW_SCHEMA,
    SCRAPED_SCHEMA,
    SNAPSHOT_SCHEMA,
    TOP_MANAGEMENT_SCHEMA,
    TOP_NEIGHBORHOOD_SCHEMA,
)
from leaselake.sources.partitioned import PartitionedTable

_SNAPSHOT_PARTITION_SCHEMA = {"snapshot_date": "date"}
_SERVING_PARTITION_SCHEMA = {"ingested_at": "date"}
_LINK_SCHEMA = _SNAPSHOT_PARTITION_SCHEMA | {
    "search_url": "string",
    "page_no": "int",
    "href": "string",
}
_CHANGE_SCHEMA = (
    {"row_id": "bigint"}
    | _SNAPSHOT_PARTITION_SCHEMA
    | {"change_type": "string"}
    | CLEANED_SCHEMA
)
_REJECT_SCHEMA = SNAPSHOT_SCHEMA | {"reject_reason": "string", "bad_field": "string"}
_MALFORMED_SCHEMA = (
    FILE_POSITION_SCHEMA
    | _SNAPSHOT_PARTITION_SCHEMA
    | {"file_path": "string", "malformed_record": "string"}
)
_REPAIR_SCHEMA = (
    _SNAPSHOT_PARTITION_SCHEMA
    | {"field_name": "string", "is_repaired": "boolean"}
    | dict.fromkeys(("n_known", "n_shown", "n_sound", "n_recovered"), "bigint")
    | dict.fromkeys(("locators", "old_locators"), "array<string>")
)


class Lake:
    """The tables for every layer, from raw rows to rankings, partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        def make_table(
            name, schema, partition_by=("snapshot_date",), file_format="parquet"
        ):
            return PartitionedTable(
                spark, f"{root}/{name}", schema, partition_by, file_format
            )

        self.links = make_table("links", _LINK_SCHEMA)
        self.link_counts = make_table(
            "link_counts", _SNAPSHOT_PARTITION_SCHEMA | {"n_links": "bigint"}
        )
        self.raw = make_table(
            "raw",
            PAGE_POSITION_SCHEMA | _SNAPSHOT_PARTITION_SCHEMA | SCRAPED_SCHEMA,
            file_format="csv",
        )
        self.raw_text = replace(self.raw, layout=self.raw.layout | RAW_SCHEMA)
        self.field_repairs = make_table("field_repairs", _REPAIR_SCHEMA)
        self.malformed = make_table("malformed_records", _MALFORMED_SCHEMA)
        self.cleaned = make_table("cleaned", SNAPSHOT_SCHEMA)
        self.cleaned_csv = make_table("cleaned_csv", SNAPSHOT_SCHEMA, file_format="csv")
        self.changes = make_table(
            "changes", _CHANGE_SCHEMA, ("snapshot_date", "change_type"), "csv"
        )
        self.rejects = make_table("rejects", _REJECT_SCHEMA)

        serving_partition_cols = ("ingested_at",)
        self.history = make_table(
            "unit",
            _SERVING_PARTITION_SCHEMA | {"source_id": "bigint"} | HISTORY_SCHEMA,
            serving_partition_cols,
        )
        adopted_ids_schema = {
            "adoption_no": "int",
            "block": "bigint",
            "greatest_id": "bigint",
        }
        self.adopted_ids = make_table(
            "adopted_ids", adopted_ids_schema, ("adoption_no",)
        )
        self.top_management = make_table(
            "top_management",
            _SERVING_PARTITION_SCHEMA | TOP_MANAGEMENT_SCHEMA | {"n_rated": "bigint"},
            serving_partition_cols,
        )
        self.top_neighborhood = make_table(
            "top_neighborhood",
            _SERVING_PARTITION_SCHEMA | TOP_NEIGHBORHOOD_SCHEMA,
            serving_partition_cols,
        )

    def latest_listings(self) -> DataFrame:
        """Read the latest history partition, found by directory listing without scanning others."""
        return self.history.read(self.history.partitions()[-1:]).select(*HISTORY_SCHEMA)

    def latest_rankings(self) -> tuple[DataFrame, DataFrame]:
        """Read both rankings for the latest history date, regardless of load order."""
        latest_partition = self.history.partitions()[-1:]
        return self.top_management.read(latest_partition), self.top_neighborhood.read(
            latest_partition
        )
