"""Streaming sink that publishes one version of the output directory per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastegrid.session import scoped_settings
from tastegrid.sources.store import PendingVersion, VersionedStore

# State is never evicted, so use RocksDB with changelog checkpointing unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """The output store and trigger of a streaming query.

    With a trigger interval such as ``every="1 minute"``, the query runs until stopped. Without one, it processes
    the available input and terminates. Either way, restarting on the same directory resumes from the checkpoint.
    """

    store: VersionedStore
    every: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[PendingVersion, DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` to write each micro-batch as the next version of the store.

        Each version records its batch id. If Spark replays that batch after a restart, the write is
        skipped, which gives exactly-once semantics.
        """

        def publish_once(batch: DataFrame, batch_id: int) -> None:
            metadata = self.store.current().notes
            stream_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if metadata.get("stream_id", stream_id) != stream_id:
                raise RuntimeError(
                    f"{self.store.root} has lost the checkpoint of the stream that wrote it"
                )
            if batch_id <= metadata.get("batch_id", -1):
                # Stateful operators commit their state only after the whole batch has been evaluated.
                batch.write.format("noop").mode("append").save()
                return
            # Streaming disables adaptive query execution. Re-enable it within the batch to handle skewed joins.
            with scoped_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                with self.store.publish(
                    stream_id=stream_id, batch_id=batch_id
                ) as version:
                    write_batch(version, batch)

        spark = stream.sparkSession
        writer = stream.writeStream.foreachBatch(publish_once).outputMode(mode)
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in STATE_SETTINGS.items()
        }
        with scoped_settings(spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.store.root}/_stream"
            ).start()

    def append(
        self, stream: DataFrame, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Start a query that transforms each micro-batch and appends the result to a table."""
        return self.each_batch(
            stream, lambda version, batch: version.append(table, transform(batch))
        )

    def upsert(
        self, aggregate: DataFrame, table: str, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into a table."""
        return self.each_batch(
            aggregate,
            lambda version, batch: version.upsert(table, batch, key_columns),
            mode="update",
        )
