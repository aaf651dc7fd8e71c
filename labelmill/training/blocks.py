"""Training examples serialized into Arrow blocks to make repeated passes cheap."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.cluster import small_batches
from labelmill.models.arrays import matrix_to_list_array

MAX_COLLECTED_NUMBERS = 2**20

_BLOCK_SCHEMA = "number int, content binary"
_BYTES_PER_TASK = 512 * 1024**2
_SHUFFLE_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class ExampleBlock:
    """A batch of examples in a task's memory. ``number`` is the shard ID, or 0 if unsharded."""

    number: int
    rows: pa.RecordBatch

    def __len__(self) -> int:
        return len(self.rows)

    @property
    def features(self) -> np.ndarray:
        """The ``features`` column as a matrix."""
        return self.rows["features"].flatten().to_numpy().reshape(len(self), -1)

    @property
    def classes(self) -> np.ndarray:
        """The ``label_index`` column."""
        return self.rows["label_index"].to_numpy()


class ExampleBlocks:
    """A DataFrame with one row per block, cached for the duration of a ``with`` statement.

    Each block is sent to Python as a single Arrow buffer rather than element by element. Caching
    preserves lineage, so blocks on a lost executor are recomputed. A Python worker receives only a
    few blocks at a time, regardless of how many its task processes.
    """

    def __init__(self, blocks_df: DataFrame) -> None:
        self._packed = blocks_df
        self._tasks = blocks_df.sparkSession.sparkContext.defaultParallelism

    @classmethod
    def in_place(cls, examples_df: DataFrame) -> Self:
        """Serialize examples into blocks within their existing partitions, without a shuffle."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _serialize_block(0, pa.table(batch))

        return cls(examples_df.mapInArrow(serialize_batches, _BLOCK_SCHEMA))

    @classmethod
    def in_random_shards(
        cls, examples_df: DataFrame, key_column: str, num_shards: int, seed: int
    ) -> Self:
        """Hash-partition examples by key into balanced shards, with one block per shard.

        Shard assignment and row order are deterministic for a given seed and independent of the
        input partitioning.
        """

        def serialize_shard(shard_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            sorted_rows = rows.sort_by("draw").drop_columns(["draw", "shard"])
            return pa.table(_serialize_block(shard_key[0].as_py(), sorted_rows))

        num_cores = examples_df.sparkSession.sparkContext.defaultParallelism
        return cls(
            examples_df.withColumn("draw", F.xxhash64(F.lit(seed), key_column))
            .drop(key_column)
            .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
            .repartitionById(
                min(num_shards, _SHUFFLE_TASKS_PER_CORE * num_cores), "shard"
            )
            .groupBy("shard")
            .applyInArrow(serialize_shard, _BLOCK_SCHEMA)
        )

    def __enter__(self) -> Self:
        self._packed.persist()
        try:
            with small_batches(self._packed.sparkSession):
                total_bytes = (
                    self._packed.agg(F.sum(F.octet_length("content"))).first()[0] or 0
                )
        except BaseException:
            self._packed.unpersist()
            raise
        self._tasks = max(self._tasks, math.ceil(total_bytes / _BYTES_PER_TASK))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def total(
        self,
        block_fn: Callable[[ExampleBlock], Sequence[np.ndarray | float]],
        shapes: Sequence[tuple[int, ...]],
    ) -> list[np.ndarray]:
        """Apply ``block_fn`` to every block in one pass and sum the results element-wise.

        ``shapes`` gives the shapes of the arrays that ``block_fn`` returns. Each task sums its own
        blocks. If the partial sums are too large to collect to the driver, they are first
        aggregated with a shuffle on array position.
        """
        size = sum(map(math.prod, shapes))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                for block in _deserialize_blocks(batch):
                    sums += flatten(block_fn(block))
            yield pa.record_batch([matrix_to_list_array(sums[None])], ["sums"])

        partial_sums_df = self._packed.coalesce(self._tasks).mapInArrow(
            sum_partition, "sums array<double>"
        )
        exploded_df = partial_sums_df.selectExpr(
            "posexplode_outer(sums) AS (position, value)"
        )
        if self._tasks * size > MAX_COLLECTED_NUMBERS:
            exploded_df = exploded_df.groupBy("position").sum("value")
        with small_batches(exploded_df.sparkSession):
            positions, values = (
                column.to_numpy() for column in exploded_df.toArrow().columns
            )
        return unflatten(np.bincount(positions, values, minlength=size), shapes)


def flatten(arrays: Sequence[np.ndarray | float]) -> np.ndarray:
    """Flatten and concatenate ``arrays`` into a new vector."""
    return np.concatenate([np.ravel(array) for array in arrays])


def unflatten(
    vector: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split ``vector`` into views with the given ``shapes``, reversing :func:`flatten`."""
    parts = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes[:-1]], dtype=int)
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _serialize_block(shard_id: int, rows: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows.combine_chunks())
    content = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {"number": pa.array([shard_id], pa.int32()), "content": [content]}
    )


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[ExampleBlock]:
    for shard_id, content in zip(*batch.columns):
        for rows in pa.ipc.open_stream(content.as_buffer()):
            yield ExampleBlock(shard_id.as_py(), rows)
