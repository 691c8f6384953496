"""Reduce-by-key for high-volume records, such as one record per word of a corpus.

Per-row overhead would dominate if these were Spark rows. They are shuffled as packed arrays, one
per hash bucket and batch, and reduced before and after the shuffle like a partial aggregation.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepset.llm.words import mark_run_starts

# Maps records to (pending records that still need merging with others of their key, final results).
Reducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_SQL_TYPES = {np.dtype(np.int32): "int", np.dtype(np.int64): "bigint"}


def make_records(kind: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first field must be an array; omitted fields default to 0."""
    records = np.zeros(len(next(iter(fields.values()))), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def reduce_by_key(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    reducer: Reducer,
    record_dtype: np.dtype,
    n_buckets: int,
) -> DataFrame:
    """Extract records from ``df`` with ``extract``, reduce them by key and return the results.

    Records must have a hash field named ``key``. Each batch is reduced before the shuffle, and each
    bucket is reduced incrementally after it. Memory therefore scales with the number of distinct
    keys in a bucket, and a hot key costs about one record per batch.
    """
    result_dtype = reducer(np.zeros(0, record_dtype))[1].dtype

    def combine_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pending, results in map(reducer, extract(batches)):
            buckets = (pending["key"] % n_buckets).astype(np.min_scalar_type(n_buckets))
            order = np.argsort(buckets, kind="stable")
            starts = np.flatnonzero(mark_run_starts(buckets[order]))
            chunks = [
                _serialize_records(chunk)
                for chunk in np.split(pending.take(order), starts[1:])
            ]
            # Results that are already final are shuffled with an arbitrary bucket.
            bucket_ids = buckets[order[starts]].tolist() or [0]
            result_chunks = [b""] * len(chunks)
            result_chunks[len(pending) % len(chunks)] = _serialize_records(results)
            yield pa.record_batch(
                {"bucket": bucket_ids, "records": chunks, "results": result_chunks}
            )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.zeros(0, record_dtype)
        for batch in batches:
            incoming = _deserialize_records(batch["records"], record_dtype)
            pending, results = reducer(np.concatenate([pending, incoming]))
            results = np.concatenate(
                [results, _deserialize_records(batch["results"], result_dtype)]
            )
            yield pa.record_batch(
                {name: results[name].copy() for name in result_dtype.names}
            )

    packed_df = df.mapInArrow(
        combine_and_partition, "bucket bigint, records binary, results binary"
    )
    schema = ", ".join(
        f"{name} {_SQL_TYPES[result_dtype[name]]}" for name in result_dtype.names
    )
    return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, then all second, ...) to aid compression."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def _deserialize_records(chunks: pa.Array, kind: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(chunk, np.uint8).reshape(kind.itemsize, -1)
        for chunk in chunks.tolist()
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), kind)
