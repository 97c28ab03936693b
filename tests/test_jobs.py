"""Tests for batch job outputs and behavior on rerun or interruption."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, when
from cellcohort.operators.frequencies import wide_frequencies
from cellcohort.operators.integrity import orphans
from cellcohort.plans import (
    exports,
    history,
    prediction,
    structure,
)
from cellcohort.plans.response import analyse_response
from cellcohort.plans.scoring import score_sheet
from cellcohort.queries import (
    comparisons,
    distributions,
    distributions_sql,
    frequencies_sql,
)
from cellcohort.schemas import (
    COUNT_ENTRIES,
    POPULATIONS,
    SAMPLE_SHEET,
    UPLOAD_LINES,
)
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_sheet, read_table
from tests.studies import sheet_row
from tests.support import assert_same_rows, create_df, records, run_sql, tuples

CONFLICTING_SHEET_ROWS = [
    sheet_row("fine", (1, None, 3, 4, 5)),
    sheet_row("fine", (1, None, 3, 4, 5)),
    sheet_row("rerun"),
    sheet_row("rerun", (0, 0, 0, 0, 0)),
    sheet_row("young", subject="two ages", age=20),
    sheet_row(None, subject="two ages", age=None),
    sheet_row("nobody's", subject=None),
]


@pytest.fixture
def awkward(built_studies) -> str:
    return built_studies["awkward"]


def collect_store_tables(store: Store) -> list:
    return [tuples(df) for df in store.tables().values()]


def test_reading_one_project_prunes_other_partitions(
    spark, awkward, small_study, tmp_path
):
    exports.partition_by_project(Store.open(spark, small_study), str(tmp_path))
    full_store = exports.partition_by_project(Store.open(spark, awkward), str(tmp_path))
    assert tuples(full_store.subjects) == tuples(Store.open(spark, awkward).subjects)
    expected = tuples(full_store.cell_counts.where("project_id = 'p1'"))
    for file in tmp_path.glob("*/project_id=*/*.parquet"):
        if file.parent.name != "project_id=p1":
            file.write_text("made unreadable for this test")
    project_store = exports.read_partitioned_store(spark, str(tmp_path), "p1")
    assert tuples(project_store.cell_counts) == expected != []


def test_history_returns_point_in_time_counts(spark, awkward, tmp_path):
    all_entries = read_table(spark, awkward, COUNT_ENTRIES)
    history_dir = str(tmp_path)
    for entries in (all_entries.limit(5), all_entries):
        history.save_count_history(
            Store.open(spark, awkward).cell_counts, entries, history_dir
        )
    for as_of in (
        "1900-01-01T00:00:00Z",
        "2024-03-01T23:00:00Z",
        "2030-01-01T00:00:00Z",
    ):
        entries_subquery = f"(FROM count_entries WHERE entered_at <= '{as_of}')"
        statement = frequencies_sql.CORRECTED_COUNTS.replace(
            "count_entries", entries_subquery
        )
        expected = run_sql(awkward, statement)
        actual = history.read_counts_as_of(
            spark, history_dir, datetime.fromisoformat(as_of)
        )
        assert_same_rows(
            actual, [{name: row[name] for name in actual.columns} for row in expected]
        )


@pytest.mark.parametrize(
    "earlier_rows, complaint",
    [
        (
            [sheet_row("a"), sheet_row("b"), sheet_row("b", (90, 1, 1, 1, 1))],
            "two values .* for b",
        ),
        (
            [sheet_row("a"), sheet_row("b"), sheet_row("b", (0, 0, 0, 0, 0))],
            "two values .* for b",
        ),
        ([sheet_row("a")], "lacks sample b"),
    ],
)
def test_rejects_frequency_table_from_different_sheet(
    spark, tmp_path, earlier_rows, complaint
):
    stale_df = wide_frequencies(create_df(spark, SAMPLE_SHEET, earlier_rows))
    sheet = create_df(spark, SAMPLE_SHEET, [sheet_row("a"), sheet_row("b")])
    with pytest.raises(Exception, match=complaint):
        structure.run_pca(sheet, str(tmp_path), stale_df)


@pytest.mark.parametrize("from_table", [False, True])
def test_all_analyses_include_additional_population(
    spark, awkward, tmp_path, from_table
):
    populations = [*POPULATIONS, "treg"]
    sheet = read_sheet(spark, awkward)
    extended_sheet = sheet.withColumn(
        "treg", when(col("response") == "yes", 9000).otherwise(1)
    )
    job_kwargs = {
        "sheet": extended_sheet,
        "output_dir": str(tmp_path),
        "populations": populations,
    }
    if from_table:
        job_kwargs |= {
            "sheet": sheet,
            "saved": wide_frequencies(extended_sheet, populations=populations),
        }
    report_df = analyse_response(**job_kwargs)["test_report"]
    assert (
        report_df.count() == 6
        and report_df.where("population = 'treg'").first().significant_mw_fdr
    )
    assert (
        prediction.run_logistic(**job_kwargs)["coefficients"].first().feature == "treg"
    )
    assert structure.run_pca(**job_kwargs)["variance"].columns[2:] == populations
    assignments = structure.run_subtypes(**job_kwargs)["assignments"].toPandas()
    assert assignments.cluster_name.str.contains("treg-dominant").any()
    assert assignments[populations].sum(axis=1).between(99.999, 100.001).all()


@pytest.mark.parametrize(
    "job, output, columns",
    [
        (
            prediction.run_logistic,
            "predictions",
            ["sample", "probability", "prediction"],
        ),
        (structure.run_pca, "scores", ["sample", "pc1", "pc2"]),
        (structure.run_subtypes, "assignments", ["sample", "cluster", "cluster_name"]),
    ],
)
def test_saved_model_reproduces_training_job_output(
    spark, awkward, tmp_path, job, output, columns
):
    sheet = read_sheet(spark, awkward)
    output_dir = str(tmp_path)
    expected_df = job(sheet, output_dir)[output].select(columns)
    scored_df = score_sheet(sheet, output_dir, output_dir)
    assert_same_rows(
        scored_df.join(expected_df, "sample", "left_semi").select(columns),
        records(expected_df),
    )
    assert scored_df.count() > expected_df.count()

    job(sheet.limit(0), output_dir)
    with pytest.raises(ValueError, match="too few samples"):
        score_sheet(sheet, output_dir, output_dir)


def test_response_analysis_with_shared_scans_matches_standalone_queries(
    spark, awkward, tmp_path
):
    outputs = analyse_response(read_sheet(spark, awkward), str(tmp_path))
    statements = {
        "summary_statistics": distributions_sql.GROUP_SUMMARIES,
        "histogram": distributions_sql.HISTOGRAMS,
        "density": distributions_sql.HISTOGRAM_OVERLAYS,
        "boxes": distributions_sql.BOXPLOT_STATS,
        "box_outliers": distributions_sql.OUTLIERS,
    }
    for name, statement in statements.items():
        assert_same_rows(outputs[name], run_sql(awkward, statement))
    standalone_queries = {
        "equal_variance": comparisons.levene_test,
        "normality": distributions.shapiro_wilk,
        "normal_qq": distributions.normal_qq,
    }
    for name, query in standalone_queries.items():
        assert_same_rows(outputs[name], records(query(spark, awkward)))
