"""Builders for test study datasets. All subjects, samples and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cellcohort.schemas import COUNT_COLUMNS, SAMPLE_SHEET, SHEET_TO_STORE_COLUMNS
from tests.support import INPUT_TABLES, create_arrow_table

CSV_HEADER = ",".join(SAMPLE_SHEET.columns)
CSV_RECORD = "p1,u1,melanoma,50,M,miraclib,yes,s1,PBMC,0,10,20,40,10,20"


def sheet_row(
    sample: str | None, counts=(10, 20, 40, 10, 20), **changes: object
) -> dict:
    """Build a responder's baseline PBMC row for the default trial, overridden by ``changes``."""
    row = {
        "project": "p1",
        "subject": f"of {sample}",
        "condition": "melanoma",
        "age": 50,
        "sex": "M",
        "treatment": "miraclib",
        "response": "yes",
        "sample": sample,
        "sample_type": "PBMC",
        "time_from_treatment_start": 0,
    }
    return row | dict(zip(COUNT_COLUMNS, counts, strict=True)) | changes


def make_count_entry(
    entry_id, sample_id, population, cell_count, hour=0, retracted=False, delay=0
) -> dict:
    entered_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)
    return {
        "entry_id": entry_id,
        "sample_id": sample_id,
        "population": population,
        "cell_count": cell_count,
        "retracted": retracted,
        "entered_at": entered_at,
        "received_at": entered_at + timedelta(hours=delay),
    }


def write_study(study_dir: Path, **tables: list) -> str:
    """Write each input table to ``study_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = create_arrow_table(table, tables.get(table.name, []))
        pq.write_table(arrow_table, study_dir / f"{table.name}.parquet")
    return str(study_dir)


def make_edge_case_uploads() -> dict[str, list[str]]:
    numbers = [
        "46.0",
        "-0",
        "007",
        "n.d.",
        '"12,480"',
        "4.5",
        "+4",
        " 4",
        "٤",
        "4.",
        "-",
        "1e3",
    ]
    numbers += [str(2**63 - 1), str(2**63), f"{-(2**63)}.0", "NA", '""', '"#N/A"']
    texts = [
        '"a, ""b"""',
        '"open',
        'in"side',
        '"shut"late',
        " none ",
        '""""',
        '"<NA>"',
        "\\",
    ]
    texts += ['"' + 'long "" remark, ' * 3000 + '"']
    return {
        "plain.csv": [
            CSV_HEADER,
            CSV_RECORD,
            "",
            CSV_RECORD,
            CSV_HEADER,
            CSV_RECORD + ",",
            "p1,u1",
            ",",
            " ",
        ],
        "site 7/a+b 100%.csv": ["\N{BYTE ORDER MARK}" + CSV_HEADER, CSV_RECORD],
        "numbers.csv": [
            CSV_HEADER,
            *(CSV_RECORD.replace("50", number) for number in numbers),
        ],
        "texts.csv": [
            CSV_HEADER,
            *(CSV_RECORD.replace("melanoma", text) for text in texts),
        ],
        "reversed.csv": [
            ",".join(f'"{field}"' for field in ["x", *reversed(line.split(",")), "x"])
            for line in (CSV_HEADER, CSV_RECORD)
        ],
        "header only.csv": [CSV_HEADER],
        "lacking.csv": [
            CSV_HEADER.replace("age", "Age").replace("sex", "sample"),
            CSV_RECORD,
        ],
        "broken header.csv": ['"' + CSV_HEADER, CSV_RECORD],
        "blank header.csv": ["", CSV_RECORD],
    }


def make_upload_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_edge_case_study(seed: int = 5) -> dict[str, list]:
    """Generate small tables with nulls, label variants, empty strings, duplicates, ties and hot keys."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, *variants: object) -> object:
        return value if rng.random() < 0.85 else rng.choice([None, *variants])

    def random_subject(subject_id: str | None) -> dict:
        return {
            "subject": subject_id,
            "project": maybe_corrupt(
                rng.choice(["p1", "p2"]), "", "a/b=c", "007", "_x", "é"
            ),
            "condition": maybe_corrupt(
                "melanoma", "Melanoma", ' a, "b" ', "", "NA", "two\nlines"
            ),
            "age": maybe_corrupt(rng.randint(20, 80), 999),
            "sex": maybe_corrupt(rng.choice("MF"), "m"),
            "treatment": maybe_corrupt("miraclib", "none", "é\\"),
            "response": maybe_corrupt(rng.choice(["yes", "no"]), "Yes", "no "),
        }

    def random_visit() -> dict:
        timepoint = maybe_corrupt(rng.choice([0, 0, 7, 14]), -7)
        return {
            "sample_type": maybe_corrupt("PBMC", "WB", "pbmc"),
            "time_from_treatment_start": timepoint,
        }

    def random_count() -> int | None:
        return (
            rng.randint(1, 400)
            if rng.random() < 0.95
            else rng.choice([None, 0, -1, 2**40])
        )

    def random_counts() -> list:
        base_counts = (
            [10, 20, 40, 10, 20]
            if rng.random() < 0.35
            else [random_count() for _ in range(5)]
        )
        return (
            maybe_corrupt(base_counts, [0] * 5, [1, -1, 0, 0, 0], [0, -1, 0, 0, 0])
            or [None] * 5
        )

    sheet_subjects = [random_subject(f"u{i}") for i in range(90)] + [
        random_subject(""),
        random_subject(None),
    ]
    skewed_subjects = sheet_subjects + [sheet_subjects[0]] * 45
    sheet = [
        sheet_row(
            maybe_corrupt(f"s{i}", "s1", "", " s2"),
            random_counts(),
            **rng.choice(skewed_subjects),
            **random_visit(),
        )
        for i in range(500)
    ]
    sheet += [sheet_row(f"t{i}", **random_subject(f"u{i}")) for i in range(80, 86)]
    sheet += rng.choices(sheet, k=20) + [sheet_row("hot")] * 250

    stored_subjects = sheet_subjects[:60] + [
        random_subject(f"u{i}") for i in range(70, 100)
    ]
    subjects = [
        {SHEET_TO_STORE_COLUMNS.get(name, name): row[name] for name in row}
        for row in stored_subjects
    ]
    samples = [
        {
            "sample_id": f"s{i}",
            "subject_id": rng.choice(skewed_subjects)["subject"],
            **random_visit(),
        }
        for i in range(300, 620)
    ]
    populations = [*COUNT_COLUMNS, "B_cell", "nk_cell ", "γδ", "a.b`c", "sample"]
    cell_counts = [
        (f"s{i}", population, random_count() if i % 40 else 0)
        for i in range(310, 640)
        for population in populations
        if rng.random() < (0.95 if population in COUNT_COLUMNS else 0.08)
    ]
    entries = [
        make_count_entry(
            entry_id,
            maybe_corrupt(f"s{rng.randint(605, 645)}", "s610"),
            maybe_corrupt(rng.choice(COUNT_COLUMNS), *populations),
            random_count(),
            hour=rng.choice([0, 0, 23, 24, 60, -500_000]),
            retracted=rng.random() < 0.1,
            delay=rng.choice([0, 24, 24.001, 200]),
        )
        for entry_id in range(700)
    ]
    entries += rng.choices(entries, k=60)
    rng.shuffle(entries)
    definitions = [
        {"cohort_name": name, "needs_response": False, **criteria}
        for name, criteria in {
            "everyone": {},
            "assessed": {"needs_response": True},
            "baseline": {"condition": "melanoma", "time_from_treatment_start": 0},
            "Baseline": {"condition": "Melanoma", "time_from_treatment_start": 0},
            "copy": {"condition": "melanoma", "time_from_treatment_start": 0},
            "men": {
                "treatment": "miraclib",
                "sample_type": "PBMC",
                "sex": "M",
                "response": "yes",
            },
            "unnamed condition": {"condition": ""},
            "nobody": {"treatment": "unknown"},
        }.items()
    ]
    return {
        "sample_sheet": sheet,
        "upload_lines": make_upload_rows(make_edge_case_uploads())
        + [("headless.csv", 2, CSV_RECORD)],
        "subjects": subjects,
        "samples": samples,
        "cell_counts": cell_counts,
        "count_entries": entries,
        "cohort_definitions": definitions,
    }
