"""A table with one row per key, where each batch writes only the keys it upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length

from leaselake.operators.keyed import null_safe_join
from leaselake.sources.versioned import VersionedTable

_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 64


class KeyedTable:
    """A merge-on-read table stored as a base snapshot plus one delta per batch.

    `fold` reduces rows to one per key. Its result must not depend on how the input is grouped,
    since it is applied first to each batch and later to a key's base row and deltas. After
    `max_deltas` batches, the table is compacted into a new base. The first base is `initial_df`,
    which must have one row per key. It is read in place rather than copied, so it must not change
    before the first compaction.
    """

    def __init__(
        self,
        path: str,
        initial_df: DataFrame,
        key: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        max_deltas: int = 32,
    ):
        self.key = key
        self.fold = fold
        self.max_deltas = max_deltas
        self._bases = VersionedTable(path, initial_df)
        self._deltas = VersionedTable(f"{path}/deltas", initial_df.limit(0))

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        versions = (self._bases.version(), self._deltas.version())
        return max(
            (version for version in versions if version is not None), default=None
        )

    def has_reached(self, version: int) -> bool:
        """Return whether `version` or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def read(self) -> DataFrame:
        """Return all current rows, merging only the keys that have deltas."""
        base_df = self._bases.read()
        pending_versions = self._pending()
        if not pending_versions:
            return base_df
        deltas_df = self._deltas.read_together(pending_versions)
        changed_keys = self._keys_of(deltas_df)
        merged_df = self.fold(
            null_safe_join(base_df, changed_keys, self.key, "left_semi").unionByName(
                deltas_df
            )
        )
        return null_safe_join(base_df, changed_keys, self.key, "left_anti").unionByName(
            merged_df
        )

    def rows_for(self, df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in `df`."""
        stored_df = self._bases.read().unionByName(
            self._deltas.read_together(self._pending())
        )
        return self.fold(
            null_safe_join(stored_df, self._keys_of(df), self.key, "left_semi")
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a batch atomically: an interruption leaves either the old or the new state."""
        self._deltas.commit(self.fold(df), version)
        if len(self._pending()) >= self.max_deltas:
            self._bases.commit(self.read(), version)

    def _pending(self) -> list[int]:
        return self._deltas.versions_after(self._bases.version())

    def _keys_of(self, df: DataFrame) -> DataFrame:
        """Select the join keys, broadcasting them if small enough to avoid shuffling the base."""
        keys = df.select(*self.key)
        estimated_bytes = F.sum(
            octet_length(concat_ws("", *self.key)) + _BYTES_PER_ENTRY
        )
        can_broadcast = (
            keys.agg(estimated_bytes).first()[0] or 0
        ) <= _MAX_BROADCAST_BYTES
        return broadcast(keys) if can_broadcast else keys.distinct()
