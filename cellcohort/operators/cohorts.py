"""Cohort filters that select the samples for an analysis, defined in code or in a saved table."""

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from cellcohort.functions.numbers import sum_columns
from cellcohort.workspace import prepare_lookup

RESPONDER, NON_RESPONDER = "yes", "no"
MALE, FEMALE = "M", "F"

# Columns that a saved cohort definition can filter on.
CRITERIA = (
    "condition",
    "treatment",
    "sample_type",
    "time_from_treatment_start",
    "sex",
    "response",
)


@dataclass(frozen=True)
class Cohort:
    """A sample filter made of exact-match ``criteria`` and non-null (``known``) columns."""

    criteria: dict[str, object] = field(default_factory=dict)
    known: tuple[str, ...] = ()

    def where(self, **criteria: object) -> "Cohort":
        """Add or override criteria; a tuple matches any of its values."""
        return Cohort(self.criteria | criteria, self.known)

    def with_known(self, *columns: str) -> "Cohort":
        return Cohort(self.criteria, self.known + columns)

    def labelled(self) -> "Cohort":
        """Keep responders and non-responders, excluding values such as ``Yes`` or ``pending``."""
        return self.where(response=(RESPONDER, NON_RESPONDER))

    def rules(self) -> dict[str, Column]:
        """Return the membership predicates, keyed by exclusion reason."""
        matches = {
            f"other_{column}": (
                col(column).isin(*value)
                if isinstance(value, tuple)
                else col(column) == value
            )
            for column, value in self.criteria.items()
        }
        return matches | {f"null_{column}": isnotnull(column) for column in self.known}

    def predicate(self) -> Column:
        return reduce(and_, self.rules().values(), lit(True))


ALL_SAMPLES = Cohort()
PBMC_SAMPLES = ALL_SAMPLES.where(sample_type="PBMC")


@dataclass(frozen=True)
class Trial:
    """The condition and treatment under study, and the cohorts that its analyses use."""

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"

    @property
    def treated(self) -> Cohort:
        """Treated samples of any type, used by the logistic model."""
        return ALL_SAMPLES.where(condition=self.condition, treatment=self.treatment)

    @property
    def sampled(self) -> Cohort:
        return self.treated.where(sample_type=self.sample_type)

    @property
    def analysis(self) -> Cohort:
        """Samples from all time points with a non-null response."""
        return self.sampled.with_known("response")

    @property
    def compared(self) -> Cohort:
        """The two arms of the responder comparison."""
        return self.sampled.labelled()

    @property
    def baseline(self) -> Cohort:
        """Samples from the start of treatment, whether or not a response was recorded."""
        return self.sampled.where(time_from_treatment_start=0)

    @property
    def male_responders(self) -> Cohort:
        return self.baseline.where(sex=MALE, response=RESPONDER)


TRIAL = Trial()


def match_saved_cohorts(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each row once per matching cohort definition, tagged with its ``cohort_name``.

    A null criterion matches any value. Each definition's non-null criteria form one of at most 64
    bitmasks. Rows are exploded over the bitmasks in use, with their masked values as the join key,
    so the match is an equi-join regardless of the number of definitions.
    """
    bitmask = sum_columns(
        isnotnull(name).cast("int") * 2**bit for bit, name in enumerate(CRITERIA)
    )
    cohort_lookup = prepare_lookup(
        definitions.select(
            "cohort_name",
            "needs_response",
            bitmask.alias("pattern"),
            struct(*CRITERIA).alias("required"),
        )
    )
    bitmasks = cohort_lookup.agg(collect_set("pattern")).first()[0]
    masked_columns = [
        when(bit_get("pattern", lit(bit)) == 1, col(name)).alias(name)
        for bit, name in enumerate(CRITERIA)
    ]
    return (
        df.withColumn("pattern", explode(lit(bitmasks).cast("array<int>")))
        .withColumn("required", struct(*masked_columns))
        .join(cohort_lookup, ["pattern", "required"])
        .where(~col("needs_response") | isnotnull("response"))
        .select("cohort_name", *df.columns)
    )
