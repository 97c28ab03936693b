"""Intermediate results, materialized to the cluster's shared storage to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Literal, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellcohort.sources.filesystem import SharedPath, TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 8 << 20
# Repeated text can compress 1000x, so only a table's uncompressed size bounds its size in memory.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# A key sets one bit per 64-bit word of its slot. A higher fill gives too many false positives.
_BLOOM_WORD_COLUMNS = [f"filter_word_{number}" for number in range(4)]
_MAX_BLOOM_FILL_RATIO = 0.8

Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder.

    Its contents are deleted when the enclosing :func:`scratch_scope` or the application ends.
    """
    folder = TemporaryFolder(
        spark, _get_application_folder(spark.sparkContext, _get_shared_folder(spark))
    )
    _scoped_temp_folders.get([]).append(folder)
    return f"{folder.location}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or job's scratch tables on exit. Its results must be written by then."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext, shared: str) -> str:
    return TemporaryFolder(context, shared).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, to avoid recomputation."""
    return _write_scratch(rows)[0]


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """:func:`materialize` ``rows``, unless the plan is already a plain Parquet scan."""
    plan = rows._jdf.queryExecution().analyzed()
    is_parquet = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return rows if is_parquet else materialize(rows)


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` as the lookup side of a join whose other side may be skewed.

    The rows are materialized to measure their size. A small table is broadcast. A larger one uses a
    plain shuffle join, which lets adaptive query execution split skewed partitions; it cannot do
    that for a join that reads directly from an aggregation.
    """
    return _materialize_and_check_size(rows)[0]


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys, stored as a broadcast table.

    Its bits take at most twice ``BROADCAST_LIMIT_BYTES``, enough for about 50 million keys.
    """

    def __init__(self, rows: DataFrame, *key: str):
        self._key = key
        self._types = rows.select(*key).dtypes
        num_slots = max(2 * BROADCAST_LIMIT_BYTES // (8 * len(_BLOOM_WORD_COLUMNS)), 1)
        key_hash, masks = xxhash64(*key), {}
        for word_index, word in enumerate(_BLOOM_WORD_COLUMNS):
            bit_index = (
                shiftrightunsigned(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
            )
            masks[word] = call_function("shiftleft", lit(1).cast("long"), bit_index)
        slot = shiftrightunsigned(key_hash, 6 * len(masks)) % num_slots
        word_aggs = [bit_or(mask).alias(word) for word, mask in masks.items()]
        self._slots = materialize(
            rows.groupBy(slot.alias("filter_slot")).agg(*word_aggs)
        )
        bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        self._passes = [col("filter_slot") == slot, *bit_checks]
        (num_set_bits,) = self._slots.agg(
            F.sum(bit_count(_BLOOM_WORD_COLUMNS[0]))
        ).first()
        self._is_full = (num_set_bits or 0) > _MAX_BLOOM_FILL_RATIO * 64 * num_slots

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and definite non-matches, without a shuffle.

        Null counts as a key. Candidates may include false positives, so they need an exact check.
        """
        if self._is_full or rows.select(*self._key).dtypes != self._types:
            return rows, rows.where(lit(False))
        slots_df = broadcast(self._slots)
        return rows.join(slots_df, self._passes, "semi"), rows.join(
            slots_df, self._passes, "anti"
        )

    def mark(self, rows: DataFrame, flag: str) -> DataFrame:
        """Add a ``flag`` column that is true for :meth:`split`'s candidate matches, in one pass."""
        if self._is_full or rows.select(*self._key).dtypes != self._types:
            return rows.withColumn(flag, lit(True))
        joined_df = rows.join(broadcast(self._slots), self._passes, "left")
        return joined_df.withColumn(flag, isnotnull("filter_slot")).drop(
            *self._slots.columns
        )


class SparseLookup:
    """Like :func:`prepare_lookup`, for joins where few rows match. Avoids shuffling unmatched rows
    at any table size."""

    def __init__(self, table: DataFrame, *key: str):
        self._key = list(key)
        self._table, is_broadcast = _materialize_and_check_size(table)
        self._filter = None if is_broadcast else KeyBloomFilter(self._table, *key)

    def join(self, rows: DataFrame, how: Literal["left", "semi", "anti"]) -> DataFrame:
        """Join the lookup table to ``rows``, which may be scanned twice."""
        if self._filter is None:
            return rows.join(self._table, self._key, how)
        candidates_df, unmatched_df = self._filter.split(rows)
        joined_df = candidates_df.join(self._table, self._key, how)
        return (
            joined_df
            if how == "semi"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )


def filter_by_keys(table: DataFrame, rows: DataFrame, *key: str) -> DataFrame:
    """Semi-join a large ``table`` to the keys in ``rows``, avoiding a shuffle of unmatched rows.

    An outer join cannot broadcast its preserved side, so use this to prefilter the other side.
    """
    return SparseLookup(rows.select(*key), *key).join(table, "semi")


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether they were small enough to get a broadcast hint."""
    table, path = _write_scratch(rows, **_UNCOMPRESSED_PARQUET_OPTIONS)
    can_broadcast = SharedPath(rows.sparkSession, path).size() <= BROADCAST_LIMIT_BYTES
    return broadcast(table) if can_broadcast else table, can_broadcast


def _write_scratch(rows: DataFrame, **options: str) -> tuple[DataFrame, str]:
    path = scratch_dir(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of settings or fitted parameters with the DDL schema ``columns``."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that small stages don't leave the cluster idle."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
