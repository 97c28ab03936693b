"""Tests for streaming jobs with shuffled input batches, mid-batch failures and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cellcohort.queries import frequencies_sql, streams, streams_sql
from cellcohort.queries.store_sql import ACCEPTED_RECORDS
from cellcohort.schemas import (
    CELL_COUNTS,
    COUNT_COLUMNS,
    COUNT_ENTRIES,
    SAMPLE_SHEET,
    Table,
)
from cellcohort.sources.store import Store
from cellcohort.sources.tables import stream_parquet
from cellcohort.sources.versioned import VersionedTables
from cellcohort.streaming import entries, sheet
from cellcohort.streaming.sinks import StreamFolder
from cellcohort.streaming.uploads import append_upload_counts
from tests.studies import (
    make_count_entry,
    make_edge_case_study,
    make_edge_case_uploads,
    sheet_row,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    records,
    run_sql,
    tuples,
)

# Job name -> (input table, start function, SQL or single-batch query for the expected result).
JOBS = {
    "frequencies": (
        SAMPLE_SHEET,
        lambda df, store, sink: sheet.append_frequencies(df, sink),
        streams_sql.DISTINCT_ROW_FREQUENCIES,
    ),
    "response": (
        SAMPLE_SHEET,
        lambda df, store, sink: sheet.monitor_response(df, sink),
        streams.stream_response_monitor,
    ),
    "baseline": (
        SAMPLE_SHEET,
        lambda df, store, sink: sheet.track_baseline(df, sink),
        streams_sql.SHEET_BASELINE_BREAKDOWN,
    ),
    "conflicts": (
        SAMPLE_SHEET,
        lambda df, store, sink: sheet.flag_subject_conflicts(df, sink),
        streams_sql.SUBJECT_CONFLICTS,
    ),
    "scores": (SAMPLE_SHEET, sheet.score_arrivals, streams.stream_response_scoring),
    "counts": (
        COUNT_ENTRIES,
        lambda df, store, sink: entries.upsert_counts(df, store.cell_counts, sink),
        frequencies_sql.CORRECTED_COUNTS,
    ),
    "samples": (
        COUNT_ENTRIES,
        lambda df, store, sink: entries.assemble_samples(df, sink),
        streams_sql.COMPLETE_SAMPLES,
    ),
    "daily": (
        COUNT_ENTRIES,
        lambda df, store, sink: entries.count_daily_entries(
            df, store.samples, store.subjects, sink
        ),
        streams_sql.DAILY_ENTRIES,
    ),
}


def write_input_file(input_dir: Path, table: Table, rows: list) -> None:
    input_dir.mkdir(exist_ok=True)
    temp_file = input_dir / "_draft"
    pq.write_table(create_arrow_table(table, rows), temp_file)
    temp_file.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        batch_id = max(
            (file.name for file in commits_dir.iterdir() if file.name.isdigit()),
            key=int,
        )
        (commits_dir / batch_id).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, built_studies, tmp_path, job
):
    table, start_job, query = JOBS[job]
    study = built_studies["awkward"]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    rows = make_edge_case_study()[table.name]
    random.Random(1).shuffle(rows)

    def run_job():
        stream_df = stream_parquet(spark, str(input_dir), table, batch_bytes=1)
        return start_job(
            stream_df, Store.open(spark, study), StreamFolder(str(output_dir))
        ).wait()

    write_input_file(input_dir, table, rows[:250])
    write_input_file(input_dir, table, rows[200:500])
    assert not run_job().isEmpty()
    delete_last_checkpoint_commits(output_dir)
    write_input_file(input_dir, table, rows[500:] + rows[:100])
    expected = (
        run_sql(study, query)
        if isinstance(query, str)
        else records(query(spark, study))
    )
    assert_same_rows(run_job(), expected)


def test_running_job_publishes_and_retracts_sample(spark, tmp_path):
    input_dir = tmp_path / "in"
    initial_entries = [
        make_count_entry(i, "s", name, 20) for i, name in enumerate(COUNT_COLUMNS)
    ]
    write_input_file(input_dir, COUNT_ENTRIES, initial_entries[:4])
    sink = StreamFolder(str(tmp_path / "out"), interval="100 milliseconds")
    job = entries.assemble_samples(
        stream_parquet(spark, str(input_dir), COUNT_ENTRIES), sink
    )

    def ingest_and_get_totals(*new_entries: dict) -> list[tuple]:
        write_input_file(input_dir, COUNT_ENTRIES, list(new_entries))
        job.queries[0].processAllAvailable()
        published_df = VersionedTables(spark, sink.root).read("complete_samples")
        return tuples(published_df.select("sample_id", "total_count"))

    try:
        assert ingest_and_get_totals() == []
        assert ingest_and_get_totals(initial_entries[4]) == [("s", 100)]
        assert (
            ingest_and_get_totals(
                make_count_entry(7, "s", "b_cell", None, hour=5, retracted=True)
            )
            == []
        )
        assert (
            ingest_and_get_totals(make_count_entry(8, "s", "b_cell", 30, hour=4)) == []
        )
        assert ingest_and_get_totals(
            make_count_entry(9, "s", "b_cell", 40, hour=5)
        ) == [("s", 120)]
    finally:
        job.stop()


def test_failed_batch_leaves_table_unchanged_and_null_keys_are_quarantined_once(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    sink = StreamFolder(str(tmp_path / "out"))
    stored_df = create_df(spark, CELL_COUNTS, [("s", "b_cell", 1), ("s", "treg", 2)])
    null_key_entries = [
        make_count_entry(2, None, "b_cell", 5),
        make_count_entry(3, "s", None, 5),
    ]

    def start_job():
        stream_df = stream_parquet(spark, str(input_dir), COUNT_ENTRIES)
        return entries.upsert_counts(stream_df, stored_df, sink)

    write_input_file(
        input_dir,
        COUNT_ENTRIES,
        [make_count_entry(1, "s", "b_cell", 5), *null_key_entries],
    )
    initial_rows = tuples(start_job().wait())
    write_input_file(
        input_dir,
        COUNT_ENTRIES,
        [make_count_entry(4, "s", "treg", None, retracted=True), *null_key_entries],
    )
    with monkeypatch.context() as patched:
        patched.setattr(VersionedTables, "commit", None)
        failing_job = start_job()
        with pytest.raises(StreamingQueryException):
            failing_job.wait()
    assert (
        tuples(failing_job.read())
        == initial_rows
        == [("s", "b_cell", 5, 1), ("s", "treg", 2, None)]
    )
    assert tuples(start_job().wait()) == [("s", "b_cell", 5, 1)]
    quarantine_df = spark.read.parquet(sink.path("quarantine")).select(
        "entry_id", "reason"
    )
    assert tuples(quarantine_df) == [(2, "null_sample_id"), (3, "null_population")]


def test_uploaded_files_are_processed_exactly_once(spark, built_studies, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    files = list(make_edge_case_uploads().items())

    def run_job(new_files: list[tuple]):
        input_dir.mkdir(exist_ok=True)
        for name, lines in new_files:
            (input_dir / name).parent.mkdir(exist_ok=True)
            (input_dir / name).write_text("\n".join(lines), encoding="utf-8")
        return append_upload_counts(
            spark, str(input_dir), StreamFolder(str(output_dir))
        ).wait()

    assert run_job([]).isEmpty()
    run_job(files[:3])
    delete_last_checkpoint_commits(output_dir)
    expected = [
        {key: row[key] for key in ("file_name", "line_no")}
        | {"population": name, "sample_id": row["sample"], "cell_count": row[name]}
        for row in run_sql(built_studies["awkward"], ACCEPTED_RECORDS)
        for name in COUNT_COLUMNS
    ]
    assert_same_rows(run_job(files[3:]), expected)
    rejected_df = spark.read.parquet(str(output_dir / "rejected"))
    input_row_count = sum(bool(line) for _, lines in files for line in lines[1:])
    assert rejected_df.count() + len(expected) / 5 == input_row_count
    assert {row.reason for row in rejected_df.collect()} == {
        "bad_header",
        "malformed",
        "bad_number",
    }


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    write_input_file(tmp_path / "in", SAMPLE_SHEET, [sheet_row("s1")])
    stream_df = stream_parquet(spark, str(tmp_path / "in"), SAMPLE_SHEET)
    job = sheet.append_frequencies(stream_df, StreamFolder(str(tmp_path / "out")))
    job.wait()
    assert (
        "rocksdbPutCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
