"""Data quality checks to run on a new sheet before it is loaded or analysed."""

from pyspark.sql import DataFrame

from cellcohort.operators import quality
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.integrity import find_primary_key_violations
from cellcohort.sources.outputs import OutputFolder
from cellcohort.workspace import run_concurrently, materialize, scratch_scope


@scratch_scope()
def check_sheet(
    sheet: DataFrame, output_dir: str, trial: Trial = TRIAL
) -> OutputFolder:
    """Write the sheet's primary key violations to ``key_problems``, along with the reports
    ``attrition`` (for the analysis cohort), ``label_variants`` and ``replicate_agreement``.
    """
    sheet, outputs = materialize(sheet), OutputFolder(output_dir)
    run_concurrently(
        sheet.sparkSession,
        lambda: outputs.parquet("key_problems", find_primary_key_violations(sheet)),
        lambda: outputs.report(
            "attrition", quality.cohort_attrition(sheet, trial.analysis)
        ),
        lambda: outputs.report("label_variants", quality.label_variants(sheet)),
        lambda: outputs.report(
            "replicate_agreement", quality.replicate_agreement(sheet)
        ),
    )
    return outputs
