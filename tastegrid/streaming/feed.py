"""Streaming deduplication of the rating feed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.kernels import arrow
from tastegrid.operators.ratings import filter_complete, deduplicate_events
from tastegrid.plans.tasks import apply_to_batches


def first_deliveries(feed_df: DataFrame) -> DataFrame:
    """Drop incomplete events and deduplicate the stream, keeping the first delivery of each event.

    On a stream, Spark drops duplicates only after the shuffle. Each Arrow batch is deduplicated before the
    shuffle so that a heavily duplicated event cannot overload the task that holds its state.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(
            batch.take(np.unique(arrow.values(batch, "event_id"), return_index=True)[1])
        )

    return deduplicate_events(
        apply_to_batches(
            filter_complete(feed_df), deduplicate_batch, feed_df.schema.toDDL()
        )
    )
