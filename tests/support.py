"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import takewhile

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellcohort import schemas

INPUT_TABLES = (
    schemas.SAMPLE_SHEET,
    schemas.UPLOAD_LINES,
    schemas.SUBJECTS,
    schemas.SAMPLES,
    schemas.CELL_COUNTS,
    schemas.COUNT_ENTRIES,
    schemas.COHORT_DEFINITIONS,
)


def create_arrow_table(table: schemas.Table, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: schemas.Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in records(rows)), key=repr)


def run_sql(study_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{study_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return conn.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: list[dict],
    rel: float = 1e-9,
    near: float = 1e-12,
) -> None:
    """Assert rows match in any order. ``rel`` and ``near`` are relative and absolute float tolerances."""

    def sort_key(row: dict) -> tuple:
        non_floats = [
            repr(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]
        return non_floats, [
            value for _, value in sorted(row.items()) if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=near)
        return type(left) is type(right) and left == right

    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    def iter_stage_input_counts() -> Iterator[tuple[int, int]]:
        """Yield each stage's ID and input record count, most recent stage first."""
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    last_stage_id, _ = next(iter_stage_input_counts(), (-1, 0))
    job()
    return sum(
        count
        for _, count in takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_input_counts()
        )
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
