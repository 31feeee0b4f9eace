"""Streaming jobs that process scraped updates to the keyed table of current units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint

from leaselake.functions.conversion import is_finite, round_half_even
from leaselake.operators.keyed import last_row_per_key, with_previous_value
from leaselake.operators.sets import union_by_name
from leaselake.operators.upsert import UPDATE_ORDER, has_key, to_tracked_updates
from leaselake.plans.merge import open_state_table
from leaselake.schema import FIELDS, UNIT_KEY, UPDATE_SCHEMA
from leaselake.sources.keyed_table import KeyedTable
from leaselake.sources.partitioned import PartitionedTable
from leaselake.streaming.base import MicroBatchStore, StreamJob
from leaselake.workspace import checkpoint


class StateUpsert(StreamJob):
    """Upserts into the state table, keeping each key's latest update regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str, initial_state_df: DataFrame):
        super().__init__(spark, root)
        self.state = open_state_table(initial_state_df, root)
        self.rejects = MicroBatchStore(spark, f"{root}/rejected_updates", UPDATE_SCHEMA)

    def process(self, batch_df, batch_id):
        if not self.state.has_reached(batch_id):
            self.rejects.add(batch_df.filter(~has_key()), batch_id)
            self.state.commit(to_tracked_updates(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.state.read().select(
            *FIELDS, col("row_id").alias("last_row_id"), "n_updates"
        )


class PriceDropAlerts(StreamJob):
    """Records an alert when a rent is at least `min_drop_pct` percent below the unit's last rent.

    Updates must arrive in order. Those without a key or a valid rent are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial_state_df: DataFrame,
        min_drop_pct: int = 5,
    ):
        super().__init__(spark, root)
        self.percent = min_drop_pct
        self.known_rents = KeyedTable(
            f"{root}/known_rents",
            _filter_valid_rents(initial_state_df).withColumn(
                "batch_id", lit(-1).cast("bigint")
            ),
            UNIT_KEY,
            lambda rents_df: last_row_per_key(rents_df, UNIT_KEY, ["batch_id"]),
        )
        alert_schema = {
            column: UPDATE_SCHEMA[column]
            for column in ("row_id", "batch_no", *UNIT_KEY)
        }
        alert_schema |= {
            "old_price": "double",
            "new_price": "double",
            "batch_id": "bigint",
        }
        self.alerts = PartitionedTable(
            spark, f"{root}/alerts", alert_schema, ("batch_id",)
        )

    def process(self, batch_df, batch_id):
        if self.known_rents.has_reached(batch_id):
            return
        batch_id_col = lit(batch_id).cast("bigint")
        updates_df = _filter_valid_rents(batch_df, *UPDATE_ORDER).withColumn(
            "batch_id", batch_id_col
        )
        # Stored rents have a null batch_no, so they sort before all updates.
        rents_df = union_by_name(
            checkpoint(self.known_rents.rows_for(updates_df)), updates_df
        )
        old_cents, new_cents = (
            rint(col(name) * 100) for name in ("old_price", "price")
        )
        price_drops_df = (
            with_previous_value(rents_df, UNIT_KEY, UPDATE_ORDER, "price", "old_price")
            .filter(new_cents * 100 <= old_cents * (100 - self.percent))
            .withColumn("new_price", col("price"))
        )
        self.alerts.write(price_drops_df)
        self.known_rents.commit(
            last_row_per_key(updates_df, UNIT_KEY, UPDATE_ORDER), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


def _filter_valid_rents(df: DataFrame, *extra_cols: str) -> DataFrame:
    price = round_half_even(col("unit_price"), 2).alias("price")
    rents_df = df.filter(has_key()).select(*UNIT_KEY, *extra_cols, price)
    return rents_df.filter((col("price") > 0) & is_finite(col("price")))
