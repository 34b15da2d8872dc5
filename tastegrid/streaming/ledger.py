"""An append-only table that lets each micro-batch read only the keys it needs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastegrid.functions.numbers import hash_bucket
from tastegrid.plans.skew import filter_by_keys
from tastegrid.sources.store import PendingVersion

_N_BUCKETS = 4096


@dataclass(frozen=True)
class HashClusteredTable:
    """A table whose files are sorted by a hash bucket of ``key``, enabling file skipping on key lookups."""

    version: PendingVersion
    name: str
    key: str

    def exists(self) -> bool:
        return self.name in self.version.tables

    def add(self, df: DataFrame) -> None:
        self.version.append(
            self.name,
            df.withColumn("bucket", hash_bucket(self.key, _N_BUCKETS)),
            sorted_by="bucket",
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, which should be cheap to scan."""
        buckets = [
            bucket
            for (bucket,) in keys_df.select(hash_bucket(self.key, _N_BUCKETS))
            .distinct()
            .collect()
        ]
        pruned_df = self.version.read(self.name).filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        return filter_by_keys(pruned_df.drop("bucket"), keys_df, self.key)
