import pyarrow.parquet as pq
import pytest

from cellcohort import cli
from cellcohort.queries import catalog
from tests.studies import CSV_HEADER, CSV_RECORD


def run(command: str, **options: object) -> None:
    cli.main([command, *(f"--{name}={value}" for name, value in options.items())])


@pytest.mark.usefixtures("spark")
def test_load_merge_and_report_with_custom_condition(tmp_path):
    first_csv, second_csv, store, out = (
        tmp_path / name for name in ("1.csv", "2.csv", "store", "out")
    )
    record = CSV_RECORD.replace("melanoma", "sarcoma")
    first_csv.write_text(f"{CSV_HEADER}\n{record}\n")
    second_csv.write_text(
        f"{CSV_HEADER}\n{record.replace('s1,PBMC,0,10', 's2,PBMC,0,15')}\n"
    )
    run("load", sheet=first_csv, store=store)
    run("merge", sheet=second_csv, store=store)
    run("baseline", store=store, out=out, condition="sarcoma")
    (report,) = out.glob("baseline_report/*.csv")
    assert report.read_text().splitlines() == [
        "measure,group_value,value",
        "mean_b_cells,male_responders,12.5",
        "samples_per_project,p1,2.0",
        "subjects_per_response,yes,1.0",
        "subjects_per_sex,M,1.0",
    ]
    run(
        "sql",
        store=store,
        out=out,
        statement="SELECT sum(cell_count) AS cells FROM {cell_counts}",
    )
    assert pq.read_table(out / "result").to_pylist() == [{"cells": 205}]


@pytest.mark.usefixtures("spark")
def test_named_query_writes_parquet(small_study, tmp_path):
    run("query", name="frequency_preview", data=small_study, out=tmp_path)
    assert pq.read_table(tmp_path / "frequency_preview").num_rows == 10


@pytest.mark.usefixtures("spark")
def test_ingests_uploads_in_batch_and_streaming_modes(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "site.csv").write_text(
        f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD},surplus\n"
    )
    run("ingest", inbox=inbox, out=tmp_path / "once")
    (report,) = pq.read_table(tmp_path / "once/file_report").to_pylist()
    assert (report["file_name"], report["accepted"], report["malformed"]) == (
        "site.csv",
        1,
        1,
    )
    run(
        "load",
        sheet=tmp_path / "once/accepted",
        format="parquet",
        store=tmp_path / "store",
    )
    run(
        "sql",
        store=tmp_path / "store",
        out=tmp_path,
        statement="SELECT sample_id FROM {samples}",
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"sample_id": "s1"}]
    with pytest.raises(ValueError, match="site.csv, line 3: surplus_fields"):
        cli.main(
            [
                "load-uploads",
                f"--inbox={inbox}",
                f"--store={tmp_path}/store",
                "--strict",
            ]
        )
    run("watch-uploads", inbox=inbox, out=tmp_path / "live")
    assert pq.read_table(tmp_path / "live/upload_counts").num_rows == 5


@pytest.mark.usefixtures("spark")
def test_check_reports_rows_excluded_by_label_variants(tmp_path):
    variant_record = CSV_RECORD.replace("PBMC", " pbmc").replace("s1", "s2")
    (tmp_path / "sheet.csv").write_text(
        "\n".join([CSV_HEADER, CSV_RECORD, CSV_RECORD, variant_record]), "utf-8"
    )
    run("check", sheet=tmp_path / "sheet.csv", out=tmp_path)

    def read_report(name: str) -> list[str]:
        (file,) = tmp_path.glob(f"{name}/*.csv")
        return file.read_text().splitlines()[1:]

    assert read_report("label_variants") == ["sample_type, pbmc,1,PBMC"]
    assert read_report("attrition") == [
        "p1,kept,1",
        "p1,other_sample_type,1",
        "p1,repeated_row,1",
    ]


@pytest.mark.usefixtures("spark")
def test_trained_model_scores_new_sheet(small_study, tmp_path):
    run(
        "logistic",
        sheet=f"{small_study}/sample_sheet.parquet",
        format="parquet",
        out=tmp_path,
    )
    (tmp_path / "next.csv").write_text(
        f"{CSV_HEADER}\n{CSV_RECORD.replace('yes', '')}\n"
    )
    run("score", model=tmp_path, sheet=tmp_path / "next.csv", out=tmp_path)
    (scored,) = pq.read_table(tmp_path / "scored_samples").to_pylist()
    assert scored["sample"] == "s1" and 0 < scored["probability"] < 1


@pytest.mark.usefixtures("spark")
def test_counts_as_of_before_first_entry_returns_stored_counts(small_study, tmp_path):
    entries_path = f"{small_study}/count_entries.parquet"
    run("save-history", store=small_study, entries=entries_path, out=tmp_path)
    run("counts-as-of", history=tmp_path, at="2020-01-01T00:00Z", out=tmp_path)
    stored_counts = pq.read_table(f"{small_study}/cell_counts.parquet")
    assert pq.read_table(tmp_path / "cell_counts").num_rows == stored_counts.num_rows


def test_all_commands_and_queries_have_docstrings():
    assert all(function.__doc__ for function in [*cli.COMMANDS, *catalog().values()])
    assert "watch-uploads" in cli.build_parser().format_help()
