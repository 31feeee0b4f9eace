"""A versioned table that is replaced atomically and stays readable during writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leaselake.sources import folders


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet directory per version, committed by writing a marker file.

    Reads return `initial` until the first commit. Older versions are retained for readers that
    still use them; expire them with the storage system's retention policy.
    """

    path: str
    initial: DataFrame

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        spark = self.initial.sparkSession
        all_versions = sorted(
            map(int, folders.list_partition_values(spark, self.path, "version"))
        )
        return next(
            (
                v
                for v in reversed(all_versions)
                if folders.exists(spark, self._marker(v))
            ),
            None,
        )

    def has_reached(self, version: int) -> bool:
        """Return whether `version` or a later one has been committed."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def read(self) -> DataFrame:
        """Read the latest committed version, or `initial` if there is none."""
        version = self.version()
        return self.initial if version is None else self.read_together([version])

    def versions_after(self, version: int | None) -> list[int]:
        """List the committed versions after `version`, or all of them if it is None."""
        spark = self.initial.sparkSession
        all_versions = sorted(
            map(int, folders.list_partition_values(spark, self.path, "version"))
        )
        newer_versions = (v for v in all_versions if version is None or v > version)
        return [v for v in newer_versions if folders.exists(spark, self._marker(v))]

    def read_together(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            return self.initial.limit(0)
        reader = self.initial.sparkSession.read.schema(self.initial.schema)
        return reader.option("recursiveFileLookup", True).parquet(
            *map(self._folder, versions)
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a version, overwriting any partial earlier attempt, and add its commit marker."""
        df.select(*self.initial.columns).write.mode("overwrite").parquet(
            self._folder(version)
        )
        folders.touch(df.sparkSession, self._marker(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_COMPLETE"
