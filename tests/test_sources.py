from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from cellcohort.schemas import (
    BOOLEAN,
    FREQUENCIES,
    INTEGER,
    DOUBLE,
    SAMPLE_SHEET,
    TEXT,
    UPLOAD_LINES,
    Table,
)
from cellcohort.sources import versioned
from cellcohort.sources.csv_files import (
    read_csv,
    read_frequencies_csv,
    read_sheet_csv,
    read_written_csv,
    write_csv,
)
from cellcohort.sources.versioned import VersionedTables
from cellcohort.workspace import (
    SHARED_FOLDER_CONF_KEY,
    materialize,
    scratch_dir,
    scratch_scope,
)
from tests.studies import CSV_HEADER, CSV_RECORD, sheet_row
from tests.support import create_df, records, settings, tuples

MIXED_TYPES_TABLE = Table.of(
    "mixed", first=TEXT, number=INTEGER, share=DOUBLE, flag=BOOLEAN, last=TEXT
)
NOTES_TABLE = Table.of("notes", ("id",), id=INTEGER, note=TEXT)
OTHER_TABLE = Table.of("other", ("id",), id=INTEGER, note=TEXT)
NOTE_CHANGES_TABLE = Table.of("changes", **NOTES_TABLE.types, deleted=BOOLEAN)

edge_case_text = st.text(" \t\n\r\",\\#'aé😀", max_size=6) | st.sampled_from(
    [None, "NA", "null"]
)
mixed_types_row = st.tuples(
    edge_case_text,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.booleans(),
    edge_case_text,
)


@search_settings(
    max_examples=12, deadline=None, suppress_health_check=list(HealthCheck)
)
@given(st.lists(mixed_types_row, min_size=30, max_size=60))
@example([(None,) * 5, ("", 0, 0.0, False, ""), ('""', 1, 1e-320, True, '"')])
@example([(" ", 1, 1.0, True, " ")])
@example(
    [
        ("a\r\nb", 1, 1.0, True, "\r"),
        ("#", 1, 1.0, True, "\n\n"),
        ("\0", 1, 1.0, True, "\0"),
    ]
)
def test_csv_round_trip_preserves_values(spark, rows):
    path = scratch_dir(spark, "csv")
    write_csv(create_df(spark, MIXED_TYPES_TABLE, rows), path)
    for reader in (read_csv, read_written_csv):
        assert tuples(reader(spark, path, MIXED_TYPES_TABLE.schema)) == sorted(
            rows, key=repr
        )


def test_sheet_columns_are_resolved_by_name(spark, tmp_path):
    record = (
        CSV_RECORD.replace("50", "50.0")
        .replace("yes", "NA")
        .replace(",10,20,40", ",NA,,40")
    )
    quoted_rows = [
        [f'"{field}"' for field in ["x", *line.split(",")]]
        for line in (CSV_HEADER, record)
    ]
    lines = [",".join(reversed(fields)) for fields in quoted_rows]
    path = tmp_path / "sheet.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    expected = sheet_row("s1", (None, None, 40, 10, 20), subject="u1", response="NA")
    assert records(read_sheet_csv(spark, str(path))) == [expected]
    lenient_df = read_sheet_csv(spark, str(path), missing_text_as_null=True)
    assert records(lenient_df) == [expected | {"response": None}]


def test_each_sheet_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "plain.csv": [CSV_HEADER, CSV_RECORD],
        "site [2] a+b 5%.csv": [
            ",".join(reversed(line.split(","))) for line in (CSV_HEADER, CSV_RECORD)
        ],
        "two lines.csv": [f"{CSV_HEADER},remark", f'{CSV_RECORD},"first', 'second"'],
        "empty.csv": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    assert (
        records(read_sheet_csv(spark, str(tmp_path)))
        == [sheet_row("s1", subject="u1")] * 3
    )


@pytest.mark.parametrize(
    "files, complaint",
    [
        ([[CSV_HEADER.replace("age", "years"), CSV_RECORD]], "lacks or repeats age"),
        ([[CSV_HEADER, CSV_RECORD.replace("50", "n.d.")]], "age is no bigint: n.d."),
        (
            [[CSV_HEADER, CSV_RECORD], [CSV_HEADER.replace("sex", "age"), CSV_RECORD]],
            "repeats age, sex",
        ),
        (
            [[CSV_HEADER], [CSV_HEADER, CSV_RECORD, '"' + CSV_RECORD, CSV_RECORD]],
            "1.csv, line 3: broken_quoting",
        ),
        (
            [[CSV_HEADER, '"two', 'lines"late', CSV_RECORD]],
            "0.csv, line 2: broken_quoting",
        ),
        (
            [[CSV_HEADER, "", CSV_RECORD.replace("10", "12,480")]],
            "0.csv, line 3: surplus_fields",
        ),
        (
            [[f"{CSV_HEADER},x\r{CSV_RECORD}"], [CSV_HEADER]],
            "0.csv, line 1: bad_header",
        ),
        ([[]], "no file at .* has a header"),
    ],
)
def test_malformed_sheet_raises_instead_of_dropping_values(
    spark, tmp_path, files, complaint
):
    for index, lines in enumerate(files):
        (tmp_path / f"{index}.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match=complaint):
        read_sheet_csv(spark, str(tmp_path)).collect()


def test_unescaped_quote_does_not_break_multiline_field_parsing(spark, tmp_path):
    record = CSV_RECORD.replace("p1", '5" rack').replace("melanoma", '"two\nlines"')
    (tmp_path / "sheet.csv").write_text(f"{CSV_HEADER}\n{record}\n")
    expected = sheet_row("s1", subject="u1", project='5" rack', condition="two\nlines")
    assert records(read_sheet_csv(spark, str(tmp_path))) == [expected]


def test_short_records_are_null_padded_in_single_line_and_multiline_csv(
    spark, tmp_path
):
    (tmp_path / "plain.csv").write_text(f"{CSV_HEADER}\np1,u1\n\n")
    (tmp_path / "spanning.csv").write_text(f'{CSV_HEADER},"a\nb"\r\np1,u1\r\n\r\n')
    expected = dict.fromkeys(SAMPLE_SHEET.columns) | {"project": "p1", "subject": "u1"}
    for file in tmp_path.iterdir():
        assert records(read_sheet_csv(spark, str(file))) == [expected]


def test_large_frequency_file_is_split_into_multiple_partitions(spark, tmp_path):
    lines = [",".join(FREQUENCIES.columns), *["s1,80,b_cell,10,12.5"] * 8000]
    (tmp_path / "frequencies.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        frequencies_df = read_frequencies_csv(spark, str(tmp_path))
        assert frequencies_df.rdd.getNumPartitions() > 10
    assert tuples(frequencies_df) == [("s1", 80, "b_cell", 10, 12.5)] * 8000


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    tables = VersionedTables(spark, str(tmp_path))
    initial_notes = {note_id: f"note {note_id}" for note_id in range(5000)}
    expected = {NOTES_TABLE: dict(initial_notes), OTHER_TABLE: {}}
    tables.replace({NOTES_TABLE: create_df(spark, NOTES_TABLE, initial_notes.items())})
    snapshot_df = tables.read(NOTES_TABLE)
    for step in range(5):
        changes = [
            (step, "gone", True),
            (step + 1, f"v{step}", False),
            (None, f"v{step}", False),
        ]
        tables.upsert(
            dict.fromkeys(expected, create_df(spark, NOTE_CHANGES_TABLE, changes))
        )
        for table, notes in expected.items():
            notes.pop(step, None)
            notes |= {step + 1: f"v{step}", None: f"v{step}"}
            assert (
                dict(VersionedTables(spark, str(tmp_path)).read(table.name).collect())
                == notes
            )
    assert dict(snapshot_df.collect()) == initial_notes
    assert set(snapshot_df.inputFiles()) <= set(tables.read(NOTES_TABLE).inputFiles())


def test_failed_or_conflicting_commit_leaves_tables_unchanged(spark, tmp_path):
    old_df = create_df(spark, NOTES_TABLE, [(1, "old")])
    new_df = create_df(spark, NOTES_TABLE, [(1, "new")])
    stale_writer = VersionedTables(spark, str(tmp_path))
    VersionedTables(spark, str(tmp_path)).replace(
        {NOTES_TABLE: old_df, OTHER_TABLE: old_df}
    )
    with pytest.raises(FileExistsError):
        stale_writer.replace({NOTES_TABLE: new_df})
    failing_df = new_df.withColumn("note", raise_error(lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        VersionedTables(spark, str(tmp_path)).replace(
            {NOTES_TABLE: new_df, OTHER_TABLE: failing_df}
        )
    tables = VersionedTables(spark, str(tmp_path))
    assert (
        tuples(tables.read(NOTES_TABLE))
        == tuples(tables.read(OTHER_TABLE))
        == [(1, "old")]
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_dir_raises_on_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
