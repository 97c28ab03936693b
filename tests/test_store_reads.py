"""Test scan counts and edge-case rows for loads and merges. All samples are synthetic."""

import pytest
from pyspark.sql.functions import coalesce, rand

from cellcohort.operators.reshape import split_sheet
from cellcohort.queries import store
from cellcohort.schemas import COUNT_COLUMNS, SAMPLE_SHEET, SAMPLES
from cellcohort.sources.tables import read_sheet
from cellcohort.workspace import ensure_materialized
from tests.numbered import generate_sample_sheet
from tests.studies import sheet_row, write_study
from tests.support import records, measure_rows_read, tuples

SHEET_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def mostly_new(spark, tmp_path_factory) -> str:
    stored_tables = split_sheet(generate_sample_sheet(spark, 30)).tables()
    return write_study(
        tmp_path_factory.mktemp("mostly_new"),
        sample_sheet=records(generate_sample_sheet(spark, SHEET_ROW_COUNT)),
        **{table.name: records(df) for table, df in stored_tables.items()},
    )


@pytest.fixture(scope="module")
def broken_keys(tmp_path_factory) -> str:
    """Write a study with null, empty and duplicate IDs across the sample sheet and the store."""
    stored_ids = ["changed", "disputed", "twice", "twice", "kept", "kept", None]
    return write_study(
        tmp_path_factory.mktemp("broken_keys"),
        sample_sheet=[
            *(
                sheet_row(key, subject=key)
                for key in ("", "copied", "copied", "twice", None)
            ),
            sheet_row("changed", subject="changed", age=None, b_cell=None),
            *(sheet_row("disputed", subject="disputed", age=age) for age in (50, None)),
        ],
        subjects=[
            (key, "p1", "melanoma", 50, "M", "miraclib", "yes") for key in stored_ids
        ],
        samples=[("copied", "earlier", "PBMC", 0), ("disputed", "earlier", "PBMC", 0)],
        cell_counts=[(key, "b_cell", 10) for key in stored_ids],
    )


def test_ensure_materialized_skips_copy_only_for_parquet_scans(
    spark, broken_keys, tmp_path
):
    sheet_df = read_sheet(spark, broken_keys)
    assert ensure_materialized(sheet_df) is sheet_df
    sheet_df.write.csv(f"{tmp_path}/sheet")
    for df in (
        sheet_df.withColumn("draw", rand()),
        spark.read.csv(f"{tmp_path}/sheet"),
    ):
        assert set(ensure_materialized(df).inputFiles()).isdisjoint(df.inputFiles())


def test_merge_sheet_samples_scans_sheet_at_most_six_times_and_new_rows_once(
    spark, mostly_new
):
    rows_read = measure_rows_read(
        spark, lambda: store.merge_sheet_samples(spark, mostly_new).toArrow()
    )
    assert rows_read // SHEET_ROW_COUNT <= 6 + 1 + len(COUNT_COLUMNS)


def test_merge_sheet_samples_handles_null_empty_and_duplicate_ids(spark, broken_keys):
    merged_df = store.merge_sheet_samples(spark, broken_keys).where(
        "population = 'b_cell'"
    )
    assert tuples(
        merged_df.select("sample_id", "cell_count", "subject_id", "outcome")
    ) == [
        ("", 10, "", "inserted"),
        ("changed", None, "changed", "updated"),
        ("copied", 10, "copied", "inserted"),
        ("disputed", 10, "earlier", "unchanged"),
        *[("kept", 10, None, "unchanged")] * 2,
        *[("twice", 10, "twice", "unchanged")] * 4,
        (None, 10, None, "unchanged"),
    ]


def test_merge_sheet_scans_sheet_at_most_seven_times_and_new_rows_once(
    spark, mostly_new
):
    rows_read = measure_rows_read(
        spark, lambda: store.merge_sheet(spark, mostly_new).toArrow()
    )
    subject_count = SHEET_ROW_COUNT // 3
    assert (rows_read - 5 * subject_count) // SHEET_ROW_COUNT <= 7 + 1 + len(
        COUNT_COLUMNS
    )


def test_merge_sheet_handles_null_empty_and_duplicate_ids(spark, broken_keys):
    merged_df = store.merge_sheet(spark, broken_keys).where(
        "nvl(population, 'b_cell') = 'b_cell'"
    )
    actual = tuples(
        merged_df.select("table_name", coalesce("sample_id", "subject_id"), "outcome")
    )
    shared_outcomes = [
        *[("", "inserted"), ("changed", "updated"), ("copied", "inserted")],
        *(
            (key, "unchanged")
            for key in ("disputed", "kept", "kept", *["twice"] * 4, None)
        ),
    ]
    sample_outcomes = [
        *[("", "inserted"), ("changed", "inserted"), ("copied", "updated")],
        *[("disputed", "unchanged"), ("twice", "inserted")],
    ]
    expected = {
        "cell_counts": shared_outcomes,
        "samples": sample_outcomes,
        "subjects": shared_outcomes,
    }
    assert actual == [
        (table_name, *row) for table_name, rows in expected.items() for row in rows
    ]
