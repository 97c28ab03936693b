"""Fit the response and subtype models directly on the store, using the populations it contains.

Samples may have different populations; missing values are imputed with that population's mean.
Features are numbered because names such as ``b_cell`` and ``B_cell`` would collide as columns.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    map_keys,
    struct,
)

from cellcohort.models import logistic
from cellcohort.models.pca import PrincipalComponents
from cellcohort.models.subtypes import SUBTYPES, Subtypes
from cellcohort.operators.cohorts import TRIAL, Cohort, Trial
from cellcohort.operators.features import response_label, with_split
from cellcohort.operators.frequencies import stored_cohort_values
from cellcohort.operators.metrics import with_prediction
from cellcohort.operators.reshape import collect_populations
from cellcohort.plans.prediction import write_logistic_report
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.workspace import run_concurrently, materialize, scratch_scope

_SAMPLE_ID_RENAME = {"sample": "sample_id"}


@scratch_scope()
def run_panel_logistic(
    store: Store, output_dir: str, trial: Trial = TRIAL
) -> OutputFolder:
    """Write the :func:`.prediction.run_logistic` outputs using all populations seen in training."""
    panels = _build_sample_panels(store, trial.treated.labelled()).withColumn(
        "label", response_label()
    )
    panels = materialize(with_split(panels))
    is_training = col("split") == "train"
    populations = _list_populations(panels.where(is_training))
    samples, features = _with_features(panels, populations)
    model = logistic.fit_logistic(samples.where(is_training), features)
    scored = samples.select("sample", "split", "label", logistic.probability(model))
    coefficients = logistic.coefficient_table(samples.sparkSession, model, populations)
    predictions = with_prediction(scored).withColumnsRenamed(_SAMPLE_ID_RENAME)
    return write_logistic_report(predictions, coefficients, output_dir)


@scratch_scope()
def run_panel_subtypes(
    store: Store, output_dir: str, trial: Trial = TRIAL, count: int = SUBTYPES
) -> OutputFolder:
    """Write the CSV ``subtype_map`` of component scores and subtypes, and the reports ``variance``,
    ``profiles`` and ``response_shares``."""
    panels = _build_sample_panels(store, trial.analysis)
    spark = panels.sparkSession
    populations = _list_populations(panels)
    samples, features = _with_features(panels, populations)
    pca, subtypes = run_concurrently(
        spark,
        lambda: PrincipalComponents.fit(samples, features),
        lambda: replace(
            Subtypes.fit(samples, count, features=features), labels=populations
        ),
    )
    subtype_map = pca.scores(
        subtypes.members(samples), "response", "cluster", "cluster_name"
    )
    subtype_map = subtype_map.select(
        "sample", "response", "pc1", "pc2", "cluster", "cluster_name"
    )
    variance = pca.variance_table(spark).drop(*features)
    outputs = OutputFolder(output_dir)
    run_concurrently(
        spark,
        lambda: outputs.csv(
            "subtype_map", subtype_map.withColumnsRenamed(_SAMPLE_ID_RENAME)
        ),
        lambda: outputs.report("variance", variance),
        lambda: outputs.report("profiles", subtypes.long_profiles(spark)),
        lambda: outputs.report("response_shares", subtypes.response_shares(samples)),
    )
    return outputs


def _build_sample_panels(store: Store, cohort: Cohort) -> DataFrame:
    """Return each cohort ``sample`` with its ``response`` and a map of its ``percentages``."""
    percentages = map_from_entries(collect_list(struct("population", "percentage")))
    by_sample = stored_cohort_values(store, cohort, "response").groupBy(
        "sample", "response"
    )
    return materialize(by_sample.agg(percentages.alias("percentages")))


def _list_populations(panels: DataFrame) -> list[str]:
    return collect_populations(
        panels.select(explode(map_keys("percentages")).alias("population"))
    )


def _with_features(
    panels: DataFrame, populations: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    feature_exprs = {
        f"p{i}": col("percentages")[name] for i, name in enumerate(populations)
    }
    return materialize(panels.withColumns(feature_exprs).drop("percentages")), list(
        feature_exprs
    )
