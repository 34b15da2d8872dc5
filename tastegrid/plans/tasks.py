"""Helpers for applying Arrow functions to record batches, or to cogroups either whole or in chunks."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.kernels import arrow
from tastegrid.session import union_all

Task = Callable[[pa.Table, pa.Table], pa.Table]
# Processes a group's rows in chunks, given the group's vector ids in ascending order and their feature matrix.
ChunkTask = Callable[[np.ndarray, np.ndarray, Iterator[pa.Table]], Iterator[pa.Table]]

# Large enough to amortise call overhead. At rank 50 the vectors a chunk references take at most about 10 MB.
CHUNK_ROWS = 25_000


def apply_to_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: pa.Schema | str,
    batch_rows: int = 10_000,
    finish: Callable[[], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``func`` to non-empty batches of at most ``batch_rows`` rows, without a shuffle.

    If given, ``finish`` is called at the end of each partition and its rows are appended to the output.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_rows):
                yield from func(batch.slice(offset, batch_rows)).to_batches()
        if finish:
            yield from finish().to_batches()

    return df.mapInArrow(process_partition, _to_spark_schema(schema))


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Task,
    schema: pa.Schema | str,
) -> DataFrame:
    """Call ``func`` once per key with the rows of both DataFrames. The caller must keep group sizes bounded.

    Null arrays are passed as empty arrays.
    """

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return func(left_table, right_table)

    left, right = (_prepare_cogroup_input(df).groupBy(*keys) for df in (left, right))
    return left.cogroup(right).applyInArrow(process_cogroup, _to_spark_schema(schema))


def apply_in_chunks(
    df: DataFrame,
    vectors: DataFrame,
    keys: tuple[str, str, str],
    func: ChunkTask,
    schema: pa.Schema | str,
    *,
    rank: int,
    n_tasks: int,
    piece_rows: float = CHUNK_ROWS,
    whole_ids: bool = True,
) -> DataFrame:
    """Call ``func`` once per group in ``df``, streaming its rows in chunks with one copy of its vectors in memory.

    ``keys`` names the group id column of both DataFrames, the id column of ``df`` and the id column of ``vectors``,
    which must also have ``features``. With ``whole_ids``, rows with the same id stay in one chunk. Rows and vectors
    with a null id are dropped.
    """
    group_key, key, vector_key = keys

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        vector_cache = {}
        for (group_id, has_key), slices in groupby(
            _split_batches_by_group(batches, group_key, key), itemgetter(0)
        ):
            group_batches = map(itemgetter(1), slices)
            if has_key:
                chunks = _pieces(group_batches, piece_rows, key if whole_ids else None)
                for result in func(
                    *(
                        vector_cache.pop(group_id, None)
                        or _collect_vectors([], vector_key, rank)
                    ),
                    chunks,
                ):
                    yield from result.to_batches()
            else:
                vector_cache.clear()
                vector_cache[group_id] = _collect_vectors(
                    group_batches, vector_key, rank
                )

    # Vectors sort first within each group. A single packed sort key lets Spark skip most full row comparisons.
    sort_key = expr(
        f"shiftleft(bigint({group_key}), 32) + if({key} IS NULL, 0, 1 + pmod(hash({key}), {1 << 30}))"
    )
    combined = union_all([df.dropna(subset=key), vectors.dropna(subset=vector_key)])
    sorted_df = combined.repartitionById(n_tasks, group_key).sortWithinPartitions(
        sort_key, key, vector_key
    )
    return _prepare_cogroup_input(sorted_df).mapInArrow(
        process_partition, _to_spark_schema(schema)
    )


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch], group_key: str, key: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches into slices, each labelled with its group id and whether ``key`` is non-null."""
    for batch in batches:
        labels = 2 * arrow.values(batch, group_key).astype(np.int64) + batch[
            key
        ].is_valid().to_numpy(zero_copy_only=False)
        for label, offset, count in zip(
            *np.unique(labels, return_index=True, return_counts=True)
        ):
            yield divmod(int(label), 2), batch.slice(offset, count)


def _collect_vectors(
    batches: Iterable[pa.RecordBatch], key: str, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and the ``features`` matrix. Buffers grow in place, so the batches need not stay in memory."""
    id_buffer = bytearray()
    feature_buffer = bytearray()
    for batch in batches:
        id_buffer.extend(np.asarray(arrow.values(batch, key), np.int64))
        feature_buffer.extend(
            np.asarray(arrow.column_to_matrix(batch, "features", rank), float)
        )
    return np.frombuffer(id_buffer, np.int64), np.frombuffer(feature_buffer).reshape(
        -1, rank
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], chunk_rows: float, key: str | None
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of about ``chunk_rows`` rows, keeping adjacent rows with equal ``key`` together."""
    buffer = []
    step = math.ceil(min(chunk_rows, CHUNK_ROWS) / 5)
    for batch_slice in (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, len(batch), step)
    ):
        buffer.append(batch_slice)
        if sum(map(len, buffer)) >= chunk_rows:
            table = pa.Table.from_batches(buffer)
            end = (
                int(np.argmax(arrow.values(table, key) == table[key][-1].as_py()))
                if key
                else len(table)
            )
            buffer = table.slice(end).to_batches()
            if end:
                yield table.slice(0, end)
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _prepare_cogroup_input(df: DataFrame) -> DataFrame:
    """Re-alias every column and replace null arrays with empty ones.

    Column references are ambiguous when two DataFrames share lineage, and Spark takes quadratic time to convert
    a long run of null arrays to Arrow.
    """
    columns = [
        (
            f"coalesce(`{name}`, array()) AS `{name}`"
            if dtype.startswith("array")
            else f"`{name}` AS `{name}`"
        )
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*columns)


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection after each task, which would dominate short tasks."""
    if not gc.get_freeze_count():
        gc.freeze()


def _to_spark_schema(schema: pa.Schema | str) -> StructType | str:
    return schema if isinstance(schema, str) else from_arrow_schema(schema)
