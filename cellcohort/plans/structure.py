"""Unsupervised learning jobs (PCA and clustering) for the analysis cohort.

Each job saves its model alongside its results for use by :func:`.scoring.score_sheet`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellcohort.models.pca import PrincipalComponents
from cellcohort.models.saved import save_model
from cellcohort.models.subtypes import SUBTYPES, Subtypes
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.features import complete_features
from cellcohort.schemas import POPULATIONS
from cellcohort.sources.outputs import OutputFolder
from cellcohort.workspace import run_concurrently, materialize, scratch_scope


def build_analysis_samples(
    sheet: DataFrame,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return analysis samples that have a percentage for every population, with their response."""
    return materialize(
        complete_features(
            sheet, trial.analysis, "response", features=populations, saved=saved
        )
    )


@scratch_scope()
def run_pca(
    sheet: DataFrame,
    output_dir: str,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Write the samples' ``scores`` on two principal components, and the explained ``variance``."""
    spark = sheet.sparkSession
    samples = build_analysis_samples(sheet, saved, trial, populations)
    pca = PrincipalComponents.fit(samples, populations)
    save_model(spark, output_dir, pca if pca.scaler.samples > 1 else None)
    outputs = OutputFolder(output_dir)
    run_concurrently(
        spark,
        lambda: outputs.report("variance", pca.variance_table(spark), "component"),
        lambda: outputs.parquet("scores", pca.scores(samples, "response")),
    )
    return outputs


@scratch_scope()
def run_subtypes(
    sheet: DataFrame,
    output_dir: str,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
    count: int = SUBTYPES,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Cluster the samples. Writes CSV ``assignments``, ``profiles`` and ``response_shares``."""
    spark = sheet.sparkSession
    samples = build_analysis_samples(sheet, saved, trial, populations)
    subtypes = Subtypes.fit(samples, count, features=populations)
    save_model(spark, output_dir, subtypes if subtypes.sizes else None)
    outputs = OutputFolder(output_dir)
    run_concurrently(
        spark,
        lambda: outputs.csv("assignments", subtypes.members(samples)),
        lambda: outputs.report("profiles", subtypes.profiles(spark)),
        lambda: outputs.report("response_shares", subtypes.response_shares(samples)),
    )
    return outputs
