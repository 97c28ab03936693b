"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Document sampling rates stay as close to 1, in relative entropy, as the per-source token targets
allow. Each rate is therefore ``min(exp(tilt * size), max_copies)``, with one exponential tilt per
source. Upsampling repeats long documents first and downsampling drops them first, so the fewest
documents change. The tilts minimise the convex dual using Newton's method, with the gradient and
Hessian computed as Spark aggregations.

The sampling plan is only a few values per source, so applying it does not shuffle text as long as
the plan is small enough to broadcast.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from cellcohort.llm.sampling import hash_uniform
from cellcohort.llm.words import word_count
from cellcohort.operators.ranks import running_totals, bucket_by_value
from cellcohort.workspace import prepare_lookup, materialize

MAX_NEWTON_STEPS = 100
# Relative error in expected tokens at which a tilt has converged; rounding corrects the residual.
TOLERANCE = 1e-4
# Small enough for Spark to apply the per-source top-k limit in each task before the shuffle.
_MAX_TOP_UP_CANDIDATES = 256


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that sources contribute tokens in proportion to weight.

    ``weights`` has ``source`` and ``weight`` columns. The token budget is ``budget`` times the
    total token count. Each source is capped at ``max_copies`` times its own tokens, and the excess
    is redistributed to the others by weight. ``size`` is a document's token count and defaults to
    its word count. Adds ``size``, ``source_size``, ``target``, ``rate`` and ``copies``, replacing
    any columns with those names. ``copies`` is the rate rounded up or down so that a source misses
    its target by at most half its longest document, and usually by less than a short document.

    A null source is treated as a regular source. A source without a positive weight has target 0.
    A document of size 0, such as a null or empty text, gets one copy if its source has a positive
    target. Duplicate rows are counted separately, and tied rows get the same number of copies.
    Null ids are sampled like any other id. Empty input returns an empty DataFrame. Results are
    deterministic regardless of partitioning.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError("max_copies must be at least 1 and the budget not negative")
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    sized_docs = docs.withColumn("size", size).drop(
        "source_size", "target", "rate", "copies"
    )
    sizes = materialize(
        sized_docs.select("doc_id", _source_key(), "size").where(col("size") > 0)
    )
    histogram = materialize(
        sizes.groupBy("origin", "size").agg(count("*").alias("documents"))
    )

    targets = _allocate_source_targets(histogram, weights, budget, max_copies)
    tilts = _solve_tilts(histogram, targets, max_copies)
    rates = sizes.join(tilts, "origin").withColumn(
        "rate", _sampling_rate(col("tilt"), max_copies)
    )
    plans = tilts.join(_build_rounding_plans(rates, seed), "origin", "left")

    # Store the plan in "copies", which is overwritten last, to avoid shadowing an input column.
    plan = col("copies")
    docs_with_plan = sized_docs.join(
        prepare_lookup(plans.select(struct("*").alias("copies"))),
        _source_key() == plan["origin"],
        "left",
    )
    rounds_up = (_rounding_priority(seed) <= plan["cut"]) | array_contains(
        plan["extras"], _rounding_priority(seed)
    )
    return docs_with_plan.withColumns(
        {
            "source_size": coalesce(plan["source_size"], lit(0)),
            "target": coalesce(plan["target"], lit(0.0)),
            "rate": _sampling_rate(plan["tilt"], max_copies),
        }
    ).withColumn("copies", floor("rate") + when(rounds_up, 1).otherwise(0))


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    selected = mixed.where(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    """Return the capped sampling rate. A null tilt marks an excluded source and gives rate 0."""
    capped_rate = least(exp(tilt * col("size")), lit(float(max_copies)))
    return when(tilt.isNull(), 0.0).otherwise(capped_rate)


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate per-source token targets by water-filling.

    Increases the tokens per unit of weight until the uncapped sources use the remaining budget.
    """
    valid_weights = weights.where(
        col("weight").cast("double").between(math.ulp(0), 1e300)
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(F.sum(col("size") * col("documents")).alias("source_size"))
        .join(
            valid_weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap)).drop(
                "weight"
            )
        scale = (budget * tokens - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt``. The dual's Hessian is diagonal, so all update in parallel.

    Capping the rates makes the gradient non-smooth, so each source keeps a bracket around its root
    and falls back to bisection whenever a Newton step would leave it.
    """
    target = col("target")
    tilt = col("tilt")
    tokens = col("size") * col("documents")
    # At this tilt even a single-token document reaches the rate cap.
    max_tilt = math.log(max_copies) + 1
    is_capped = target >= col("source_size") * max_copies
    state = targets.withColumns(
        {
            "tilt": when(is_capped, max_tilt).when(target > 0, 0.0),
            "low": least(log(target / col("source_size")), lit(0.0)) - 1,
            "high": lit(max_tilt),
        }
    )

    rate = _sampling_rate(tilt, max_copies)
    gradient = col("gradient")
    hessian = col("hessian")
    is_converged = F.abs(gradient) <= TOLERANCE * target
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, hessian)
    next_tilt = when((newton > low) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    columns = state.columns
    state = prepare_lookup(state)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = (
            histogram.join(state, "origin")
            .groupBy(columns)
            .agg(
                (F.sum(rate * tokens) - target).alias("gradient"),
                F.sum(when(rate < max_copies, rate * tokens * col("size"))).alias(
                    "hessian"
                ),
            )
        )
        update = {
            "tilt": when(is_converged, tilt).otherwise(next_tilt),
            "low": low,
            "high": high,
        }
        state = prepare_lookup(derivatives.withColumns(update))
        if not state.where(~is_converged).count():
            return state.select("origin", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"the tilts did not settle in {MAX_NEWTON_STEPS} Newton steps"
    )


def _rounding_priority(seed: int) -> Column:
    """Return logit(uniform draw) - logit(fractional part of the rate), or null for integer rates.

    Rounding up in ascending priority order gives each document a round-up probability close to its
    rate's fractional part (Pareto sampling; Rosen, 1997).
    """
    uniform = hash_uniform(lit(seed), "doc_id", "size")
    fraction = col("rate") % 1
    return log(uniform) - log1p(-uniform) - log(fraction) + log1p(-fraction)


def _build_rounding_plans(rates: DataFrame, seed: int) -> DataFrame:
    """Select the priorities to round up per source: all up to ``cut``, plus a few ``extras``.

    The cutoff falls just before the first document that would exceed the target. That document may
    be very long, so the remaining gap is filled from the documents after the cutoff.
    """
    tokens = col("tokens")
    priority = col("draw")
    cumulative_tokens = col("added")
    shortfalls = rates.groupBy("origin").agg(
        (first("target") - F.sum(floor("rate") * col("size"))).alias("missing")
    )
    candidates = rates.groupBy("origin", _rounding_priority(seed).alias("draw")).agg(
        F.sum("size").alias("tokens")
    )
    candidates = materialize(candidates.dropna(subset="draw"))
    fits = cumulative_tokens <= col("missing")
    cutoffs = prepare_lookup(
        running_totals(
            bucket_by_value(candidates, "draw"), ["origin"], [priority], added=tokens
        )
        .join(prepare_lookup(shortfalls), "origin")
        .groupBy("origin")
        .agg(
            F.max(when(fits, priority).otherwise(-math.inf)).alias("cut"),
            F.min(col("missing") - when(fits, cumulative_tokens).otherwise(0)).alias(
                "gap"
            ),
        )
    )

    def fill_gap(slack: int) -> Column:
        """Greedily add each document that fits the gap (``slack=1``) or narrows it (``slack=2``)."""

        def add_if_fits(plan: Column, doc: Column) -> Column:
            gap = plan["gap"] - doc["tokens"]
            extras = array_append(plan["extras"], doc["draw"])
            updated_plan = struct(gap.alias("gap"), extras.alias("extras"))
            return when(doc["tokens"] <= slack * plan["gap"], updated_plan).otherwise(
                plan
            )

        initial = struct("gap", array().cast("array<double>").alias("extras"))
        return aggregate(
            "next", initial, add_if_fits, lambda p: p.withField("gap", F.abs(p["gap"]))
        )

    return (
        candidates.join(cutoffs, "origin")
        .where(priority > col("cut"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy("origin").orderBy(priority))
        )
        .where(col("turn") <= _MAX_TOP_UP_CANDIDATES)
        .groupBy("origin", "cut", "gap")
        .agg(sort_array(collect_list(struct(priority, tokens))).alias("next"))
        .select("origin", least(fill_gap(1), fill_gap(2))["extras"].alias("extras"))
        .join(cutoffs.drop("gap"), "origin", "right")
    )
