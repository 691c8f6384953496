"""Equi-joins that broadcast the right side if it is small enough and salt hot keys otherwise."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from keepset.functions.text import quoted
from keepset.plans.storage import checkpoint_with
from keepset.settings import BROADCAST_BYTES, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. The sample affects only the plan, not the result.
_KEY_SAMPLE_FRACTION = 0.01


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"(16 + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes_sql(f"{value}.{quoted(f.name)}", f.dataType)
            for f in data_type.fields
        )
        return f"(16 + {' + '.join(field_sizes)})"
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (bytes, item) -> bytes + {element_size}), 8)"
    return "8"


def row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes in a hash join."""
    sizes = (_value_bytes_sql(quoted(f.name), f.dataType) for f in df.schema.fields)
    return f"(16L + {' + '.join(sizes)})"


def adaptive_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rare: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``left`` with a derived ``right`` of unknown size.

    The right side is checkpointed and measured. It is broadcast if it is small enough; otherwise
    the join is salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``rare``
    when few rows match, so that an inner join filters out most unmatched rows before the shuffle.
    """
    right, (size_bytes,) = checkpoint_with(
        right, f"coalesce(sum({row_bytes_sql(right)}), 0)"
    )
    if size_bytes <= BROADCAST_BYTES.get(right.sparkSession):
        return left.join(broadcast(right), list(keys), how)
    if rare and how == "inner":
        left = prefilter_by_bitmap(left, right, ", ".join(map(quoted, keys)))
    return salted_join(left, right, keys, how)


def prefilter_by_bitmap(left: DataFrame, right: DataFrame, key_sql: str) -> DataFrame:
    """Drop most ``left`` rows whose join key is not in ``right``, to avoid shuffling them.

    The right keys are hashed into a bitmap sized by the broadcast limit rather than by ``right``.
    """
    n_words = BROADCAST_BYTES.get(right.sparkSession) // 64 + 1
    word_index = expr(f"pmod(shiftright(xxhash64({key_sql}), 6), {n_words}) AS _word")
    bit_index = f"int(xxhash64({key_sql}) & 63)"
    bitmap = right.groupBy(word_index).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    joined = left.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(f"getbit(_bits, {bit_index}) = 1").drop("_word", "_bits")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    paired: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``left`` in proportion to its load.

    Only the ``right`` rows with a hot key are replicated. Set ``paired`` for a self-join, where a
    key's load is quadratic in its row count.
    """
    key_hash = xxhash64(*keys)
    hot_keys = _find_hot_keys(
        left.select(key_hash.alias("_key_hash")), power=2 if paired else 1
    )
    if hot_keys is None:
        return left.join(right.hint("merge"), list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        tagged = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return tagged.drop("_key_hash")

    n_salts = expr("coalesce(_salts, 1)")
    row_hash = xxhash64(spark_partition_id(), *map(quoted, left.columns))
    salted = with_salt_count(left).withColumn("_salt", pmod(row_hash, n_salts))
    replicated = with_salt_count(right).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted.join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
    return joined.drop("_salt", "_salts")


def _find_hot_keys(key_hashes: DataFrame, power: int) -> DataFrame | None:
    """Return salt counts for keys whose load exceeds one shuffle partition, or None if none do.

    There are at most as many hot keys as shuffle partitions.
    """
    spark = key_hashes.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    counts = (
        key_hashes.sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy("_key_hash").count()
    )
    loads = counts.rollup("_key_hash").agg(expr(f"sum(pow(count, {power})) AS load"))
    top_loads = dict(loads.orderBy(desc("load")).take(n_partitions + 1))
    total_load = top_loads.pop(None, 0)
    salt_counts = {
        key: math.ceil(load * n_partitions / total_load)
        for key, load in top_loads.items()
    }
    hot_keys = [
        {"_key_hash": key, "_salts": 2 * n} for key, n in salt_counts.items() if n > 1
    ]
    return spark.createDataFrame(pa.Table.from_pylist(hot_keys)) if hot_keys else None
