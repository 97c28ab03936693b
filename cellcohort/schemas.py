"""Table schemas. Projects have subjects, subjects have samples, and samples have cell counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Cell populations present in every sheet, in sheet column order and feature order respectively.
COUNT_COLUMNS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
POPULATIONS = tuple(sorted(COUNT_COLUMNS))

# Measured in days: 0 is the baseline and negative values are screening visits.
TIME_COLUMN = "time_from_treatment_start"

# Subject-level and sample-level columns of the sheet.
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment", "response")
SAMPLE_ATTRIBUTES = ("subject", "sample_type", TIME_COLUMN)

# Maps the sheet's ID columns to their names in the store.
SHEET_TO_STORE_COLUMNS = {
    "project": "project_id",
    "subject": "subject_id",
    "sample": "sample_id",
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and optional primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, name: str, /, key: tuple[str, ...] = (), **columns: DataType
    ) -> "Table":
        return cls(
            name, StructType([StructField(*column) for column in columns.items()]), key
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    def with_columns(self, **columns: DataType) -> "Table":
        return Table.of(self.name, self.key, **self.types | columns)


SAMPLE_SHEET = Table.of(
    "sample_sheet",
    project=TEXT,
    subject=TEXT,
    condition=TEXT,
    age=INTEGER,
    sex=TEXT,
    treatment=TEXT,
    response=TEXT,
    sample=TEXT,
    sample_type=TEXT,
    time_from_treatment_start=INTEGER,
    **dict.fromkeys(COUNT_COLUMNS, INTEGER),
)


def sheet_schema(populations: Sequence[str] = COUNT_COLUMNS) -> StructType:
    """Build the sample sheet schema with one count column per population."""
    excluded_cols = set(COUNT_COLUMNS) - set(populations)
    table = SAMPLE_SHEET.with_columns(**dict.fromkeys(populations, INTEGER))
    return StructType(
        [field for field in table.schema if field.name not in excluded_cols]
    )


UPLOAD_LINES = Table.of(
    "upload_lines",
    key=("file_name", "line_no"),
    file_name=TEXT,
    line_no=INTEGER,
    line_text=TEXT,
)

COUNT_ENTRIES = Table.of(
    "count_entries",
    entry_id=INTEGER,
    sample_id=TEXT,
    population=TEXT,
    cell_count=INTEGER,
    retracted=BOOLEAN,
    entered_at=TIMESTAMP,
    received_at=TIMESTAMP,
    technician=TEXT,
    remark=TEXT,
)

COHORT_DEFINITIONS = Table.of(
    "cohort_definitions",
    key=("cohort_name",),
    cohort_name=TEXT,
    condition=TEXT,
    treatment=TEXT,
    sample_type=TEXT,
    time_from_treatment_start=INTEGER,
    sex=TEXT,
    response=TEXT,
    needs_response=BOOLEAN,
)

SUBJECTS = Table.of(
    "subjects",
    key=("subject_id",),
    subject_id=TEXT,
    project_id=TEXT,
    condition=TEXT,
    age=INTEGER,
    sex=TEXT,
    treatment=TEXT,
    response=TEXT,
)

SAMPLES = Table.of(
    "samples",
    key=("sample_id",),
    sample_id=TEXT,
    subject_id=TEXT,
    sample_type=TEXT,
    time_from_treatment_start=INTEGER,
)

CELL_COUNTS = Table.of(
    "cell_counts",
    key=("sample_id", "population"),
    sample_id=TEXT,
    population=TEXT,
    cell_count=INTEGER,
)

QUARANTINE = Table.of("quarantine", **SAMPLE_SHEET.types, reason=TEXT)

SUBJECT_QUARANTINE = Table.of("subject_quarantine", **SUBJECTS.types, reason=TEXT)

SAMPLE_QUARANTINE = Table.of("sample_quarantine", **QUARANTINE.types)

UPLOAD_QUARANTINE = Table.of(
    "upload_quarantine", file_name=TEXT, line_no=INTEGER, reason=TEXT, line_text=TEXT
)

UPLOAD_REPORT = Table.of(
    "upload_report",
    file_name=TEXT,
    status=TEXT,
    fault_line=INTEGER,
    **dict.fromkeys(
        ("records", "bad_number", "merged_samples", "new_samples"), INTEGER
    ),
)

COUNT_HISTORY = Table.of(
    "count_history",
    key=(*CELL_COUNTS.key, "version"),
    sample_id=TEXT,
    population=TEXT,
    version=INTEGER,
    cell_count=INTEGER,
    retracted=BOOLEAN,
    entry_id=INTEGER,
    technician=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

# Tracks the entry applied to each count in a corrected frequency table, including retractions.
APPLIED_ENTRIES = Table.of(
    "applied_entries",
    key=CELL_COUNTS.key,
    sample_id=TEXT,
    population=TEXT,
    entered_at=TIMESTAMP,
    entry_id=INTEGER,
)

FREQUENCIES = Table.of(
    "frequencies",
    key=("sample", "population"),
    sample=TEXT,
    total_count=INTEGER,
    population=TEXT,
    count=INTEGER,
    percentage=DOUBLE,
)
