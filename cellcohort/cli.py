"""Command-line interface: one subcommand per job, plus ``query`` to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.enrolment import baseline_report
from cellcohort.operators.uploads import file_report
from cellcohort.plans import (
    dashboard,
    exports,
    frequencies,
    history,
    loading,
    panel,
    prediction,
    quality,
    response,
    scoring,
    structure,
)
from cellcohort.plans.study import Study
from cellcohort.queries import catalog
from cellcohort.schemas import (
    COUNT_ENTRIES,
    FREQUENCIES,
    POPULATIONS,
    SAMPLE_SHEET,
    sheet_schema,
)
from cellcohort.session import build_session
from cellcohort.sources.csv_files import read_frequencies_csv, read_sheet_csv
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.sources.tables import stream_parquet
from cellcohort.sources.upload_files import read_upload_lines
from cellcohort.sources.versioned import VersionedTables
from cellcohort.streaming import entries, sheet, uploads
from cellcohort.streaming.sinks import StreamFolder

OPTIONS = {
    "sheet": {"required": True, "help": "the lab export: a file, folder or pattern"},
    "format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "default: headed CSV",
    },
    "na_text": {
        "action": "store_true",
        "help": "read NA, None and the like in text as null",
    },
    "frequencies": {"help": "a saved CSV frequency table to take the percentages from"},
    "store": {"required": True, "help": "the store's folder"},
    "model": {
        "required": True,
        "help": "the output folder of logistic, forest, pca or subtypes",
    },
    "inbox": {"required": True, "help": "the folder of uploaded CSV files"},
    "arrivals": {
        "required": True,
        "help": "the folder that Parquet files of sheet rows arrive in",
    },
    "entries": {
        "required": True,
        "help": "the folder of Parquet files with the count entry log",
    },
    "data": {
        "required": True,
        "help": "a study folder with the input tables as <name>.parquet",
    },
    "name": {"required": True, "choices": sorted(catalog()), "metavar": "QUERY"},
    "statement": {
        "required": True,
        "help": "SQL over {subjects}, {samples} and {cell_counts}",
    },
    "out": {"required": True, "help": "the folder to write to"},
    "strict": {
        "action": "store_true",
        "help": "fail on a disputed key or a malformed upload",
    },
    "populations": {
        "nargs": "+",
        "default": POPULATIONS,
        "help": "default: the five usual ones",
    },
    "history": {"required": True, "help": "the output folder of save-history"},
    "at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "e.g. 2024-03-31T12:00Z",
    },
    "every": {"help": "keep running and look for input this often, e.g. '1 minute'"},
    "condition": {"default": TRIAL.condition, "help": "default: %(default)s"},
    "treatment": {"default": TRIAL.treatment, "help": "default: %(default)s"},
    "sample_type": {"default": TRIAL.sample_type, "help": "default: %(default)s"},
}
TRIAL_OPTIONS = tuple(vars(TRIAL))
SHEET_OPTIONS = ("sheet", "format", "na_text")
ANALYSIS_OPTIONS = (*SHEET_OPTIONS, "frequencies", "out", *TRIAL_OPTIONS)


@dataclass(frozen=True)
class Given:
    """Parsed command options, with accessors for the configured inputs and outputs."""

    spark: SparkSession
    options: argparse.Namespace

    def sheet(self) -> DataFrame:
        """Read the sample sheet.

        With a saved frequency table, only the default population columns are required.
        """
        options = vars(self.options)
        populations = (
            POPULATIONS
            if options.get("frequencies")
            else options.get("populations", POPULATIONS)
        )
        if self.options.format == "parquet":
            schema = sheet_schema(populations)
            return (
                self.spark.read.parquet(self.options.sheet)
                .select(schema.names)
                .to(schema)
            )
        return read_sheet_csv(
            self.spark, self.options.sheet, self.options.na_text, populations
        )

    def store(self) -> Store:
        return Store.open(self.spark, self.options.store)

    def store_tables(self) -> VersionedTables:
        """Open the store for writing, migrating plain Parquet to versioned tables if needed."""
        tables = VersionedTables(self.spark, self.options.store)
        if not tables.version:
            tables.replace(self.store().tables())
        return tables

    def entry_log(self) -> DataFrame:
        return self.spark.read.schema(COUNT_ENTRIES.schema).parquet(
            self.options.entries
        )

    def trial(self) -> Trial:
        return Trial(*(getattr(self.options, name) for name in TRIAL_OPTIONS))

    def analysis(self) -> dict:
        """Return the keyword arguments shared by all sheet-based analyses."""
        path = self.options.frequencies
        return {
            "sheet": self.sheet(),
            "output_dir": self.options.out,
            "saved": read_frequencies_csv(self.spark, path) if path else None,
            "trial": self.trial(),
        }

    def panel_analysis(self) -> dict:
        return self.analysis() | {"populations": self.options.populations}

    def arrivals(self) -> DataFrame:
        return stream_parquet(self.spark, self.options.arrivals, SAMPLE_SHEET)

    def entry_stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.options.entries, COUNT_ENTRIES)

    def stream_folder(self) -> StreamFolder:
        return StreamFolder(self.options.out, self.options.every)

    def outputs(self) -> OutputFolder:
        return OutputFolder(self.options.out)


COMMANDS: dict[Callable[[Given], None], Sequence[str]] = {}


def register_command(*options: str):
    def decorator(handler: Callable[[Given], None]) -> Callable[[Given], None]:
        COMMANDS[handler] = options
        return handler

    return decorator


@register_command("sheet", "na_text", "out", *TRIAL_OPTIONS)
def study(given: Given) -> None:
    """Run the five main jobs in order on a CSV sheet, resuming an interrupted run."""
    paths = (given.options.sheet, given.options.out)
    na_text = given.options.na_text
    Study(given.spark, *paths, given.trial(), missing_text_as_null=na_text).run().show()


@register_command(*SHEET_OPTIONS, "out", *TRIAL_OPTIONS)
def check(given: Given) -> None:
    """Report a sheet's key violations, dropped rows, label variants and measurement noise."""
    quality.check_sheet(given.sheet(), given.options.out, given.trial())[
        "label_variants"
    ].show()


@register_command(*SHEET_OPTIONS, "store", "strict")
def load(given: Given) -> None:
    """Overwrite the store with a sheet's subjects, samples and counts."""
    loading.load_store(given.sheet(), given.options.store, given.options.strict)


@register_command(*SHEET_OPTIONS, "store")
def merge(given: Given) -> None:
    """Atomically upsert a sheet into a store."""
    loading.merge_sheet(given.sheet(), given.store_tables())


@register_command("inbox", "store", "strict")
def load_uploads(given: Given) -> None:
    """Merge uploaded files into a store, rejecting malformed files entirely."""
    lines = read_upload_lines(given.spark, given.options.inbox)
    report = loading.load_upload_files(
        lines, given.store_tables(), given.options.strict
    )
    report.orderBy(report.status == "loaded", "file_name").show(truncate=False)


@register_command("inbox", "out")
def ingest(given: Given) -> None:
    """Parse uploaded files into typed rows and write a per-file report."""
    lines = read_upload_lines(given.spark, given.options.inbox)
    loading.ingest_uploads(lines, given.options.out).parquet(
        "file_report", file_report(lines)
    )


@register_command("store", "out")
def export(given: Given) -> None:
    """Write the store as a wide CSV sheet."""
    exports.export_sheet(given.store(), given.options.out)


@register_command("store", "out")
def partition(given: Given) -> None:
    """Write the store partitioned by project."""
    exports.partition_by_project(given.store(), given.options.out)


@register_command(*SHEET_OPTIONS, "out")
def save_frequencies(given: Given) -> None:
    """Write a sheet's frequency table as sorted CSV."""
    frequencies.save_sheet_frequencies(given.sheet(), given.options.out)


@register_command("store", "entries", "out")
def correct_frequencies(given: Given) -> None:
    """Apply the entry log to the store's frequency table, creating it on the first run."""
    tables = VersionedTables(given.spark, given.options.out)
    if FREQUENCIES.name not in tables:
        frequencies.save_stored_frequencies(given.store().cell_counts, tables)
    frequencies.apply_corrections(given.entry_log(), tables)


@register_command("store", "entries", "out")
def save_history(given: Given) -> None:
    """Write the change history of each count, from the store and the entry log."""
    history.save_count_history(
        given.store().cell_counts, given.entry_log(), given.options.out
    )


@register_command("history", "at", "out")
def counts_as_of(given: Given) -> None:
    """Write a point-in-time snapshot of the counts."""
    counts = history.read_counts_as_of(
        given.spark, given.options.history, given.options.at
    )
    given.outputs().parquet("cell_counts", counts)


@register_command(*ANALYSIS_OPTIONS, "populations")
def compare(given: Given) -> None:
    """Compare responders with non-responders."""
    response.analyse_response(**given.panel_analysis())["test_report"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def logistic(given: Given) -> None:
    """Train the logistic model and evaluate it on held-out samples."""
    prediction.run_logistic(**given.panel_analysis())["metrics"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def forest(given: Given) -> None:
    """Tune, evaluate and refit the random forest."""
    prediction.run_forest(**given.panel_analysis())["folds"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def compare_models(given: Given) -> None:
    """Run both prediction jobs and compare their scores."""
    prediction.compare_models(**given.panel_analysis())["model_metrics"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def validate(given: Given) -> None:
    """Cross-validate the logistic model with folds grouped by subject."""
    prediction.validate_by_subject(**given.panel_analysis())["metrics"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def pca(given: Given) -> None:
    """Project the analysis cohort onto two principal components."""
    structure.run_pca(**given.panel_analysis())["variance"].show()


@register_command(*ANALYSIS_OPTIONS, "populations")
def subtypes(given: Given) -> None:
    """Cluster the analysis cohort into immune subtypes."""
    structure.run_subtypes(**given.panel_analysis())["profiles"].show(truncate=False)


@register_command("store", "out", *TRIAL_OPTIONS)
def panel_logistic(given: Given) -> None:
    """Train and evaluate the logistic model on all populations in the store."""
    panel.run_panel_logistic(given.store(), given.options.out, given.trial())[
        "metrics"
    ].show()


@register_command("store", "out", *TRIAL_OPTIONS)
def panel_subtypes(given: Given) -> None:
    """Find principal components and subtypes over all populations in the store."""
    panel.run_panel_subtypes(given.store(), given.options.out, given.trial())[
        "variance"
    ].show()


@register_command("model", *ANALYSIS_OPTIONS, "populations")
def score(given: Given) -> None:
    """Apply a saved model to a sheet's samples without retraining."""
    scoring.score_sheet(model_dir=given.options.model, **given.analysis()).show()


@register_command("store", *ANALYSIS_OPTIONS)
def validate_on_store(given: Given) -> None:
    """Train both models on a sheet and test them on the store's other subjects."""
    scoring.validate_on_store(store=given.store(), **given.analysis())["metrics"].show()


@register_command("store", "out", *TRIAL_OPTIONS)
def baseline(given: Given) -> None:
    """Generate the baseline cohort report from the store."""
    given.outputs().report(
        "baseline_report", baseline_report(given.store(), given.trial())
    ).show()


@register_command("store", *ANALYSIS_OPTIONS)
def refresh_dashboard(given: Given) -> None:
    """Refresh the dashboard tables."""
    dashboard.refresh_dashboard(store=given.store(), **given.analysis())


@register_command("store", "statement", "out")
def sql(given: Given) -> None:
    """Run SQL over the store and write the result as Parquet."""
    given.outputs().parquet("result", given.store().sql(given.options.statement)).show()


@register_command("name", "data", "out")
def query(given: Given) -> None:
    """Run a named query over a study folder and write its result as Parquet."""
    result = catalog()[given.options.name](given.spark, given.options.data)
    given.outputs().parquet(given.options.name, result).show()


@register_command("inbox", "out", "every")
def watch_uploads(given: Given) -> None:
    """Append the counts from uploaded files as they arrive."""
    uploads.append_upload_counts(
        given.spark, given.options.inbox, given.stream_folder()
    ).wait()


@register_command("arrivals", "out", "every")
def watch_frequencies(given: Given) -> None:
    """Append the frequencies of incoming sheet rows."""
    sheet.append_frequencies(given.arrivals(), given.stream_folder()).wait()


@register_command("arrivals", "out", "every")
def watch_response(given: Given) -> None:
    """Update the responder comparison for each treatment as rows arrive."""
    sheet.monitor_response(given.arrivals(), given.stream_folder()).wait()


@register_command("arrivals", "out", "every", *TRIAL_OPTIONS)
def watch_baseline(given: Given) -> None:
    """Update the baseline cohort's enrolment metrics as rows arrive."""
    sheet.track_baseline(given.arrivals(), given.stream_folder(), given.trial()).wait()


@register_command("arrivals", "out", "every")
def watch_conflicts(given: Given) -> None:
    """Flag subjects with conflicting attributes across incoming rows."""
    sheet.flag_subject_conflicts(given.arrivals(), given.stream_folder()).wait()


@register_command("arrivals", "store", "out", "every", *TRIAL_OPTIONS)
def watch_scores(given: Given) -> None:
    """Score incoming samples with a logistic model trained on the store."""
    folder = given.stream_folder()
    sheet.score_arrivals(given.arrivals(), given.store(), folder, given.trial()).wait()


@register_command("entries", "store", "out", "every")
def watch_counts(given: Given) -> None:
    """Upsert new entries from the entry log into a copy of the stored counts."""
    stored_counts = given.store().cell_counts
    entries.upsert_counts(
        given.entry_stream(), stored_counts, given.stream_folder()
    ).wait()


@register_command("entries", "out", "every")
def watch_samples(given: Given) -> None:
    """Publish a sample's frequencies once all its counts are entered."""
    entries.assemble_samples(given.entry_stream(), given.stream_folder()).wait()


@register_command("entries", "store", "out", "every")
def watch_entries(given: Given) -> None:
    """Update the daily entry metrics per project as entries arrive."""
    store = given.store()
    folder = given.stream_folder()
    entries.count_daily_entries(
        given.entry_stream(), store.samples, store.subjects, folder
    ).wait()


def _format_query_list() -> str:
    descriptions = (
        f"  {name}\n      {inspect.getdoc(func)}" for name, func in catalog().items()
    )
    return "\n".join(["queries:", *descriptions])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellcohort", description="Immune-cell cohort analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        summary = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_query_list() if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellcohort").setLevel(logging.INFO)
    options.run(Given(build_session(f"cellcohort {options.run.__name__}"), options))
