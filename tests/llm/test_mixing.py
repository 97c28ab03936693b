import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellcohort.llm import queries
from cellcohort.llm.mixing import TOLERANCE, mix_sources, repeat_by_copies
from cellcohort.workspace import create_parameter_table
from tests.llm.corpora import (
    BLANK_TEXTS,
    split_ascii_words,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, group_rows, records, tuples

DOCS_SCHEMA = "doc_id long, source string, text string"


def create_weights_df(spark, weights: dict):
    return create_parameter_table(
        spark, weights.items(), "source string, weight double"
    )


def redistribute_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s, target in targets.items()
            if target > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_balanced(rows: list[dict], targets: dict, max_copies: int) -> None:
    for (source,), docs in group_rows(rows, "source").items():
        size, rate, copies = np.array(
            [(d["size"], d["rate"], d["copies"]) for d in docs]
        ).T
        assert {(d["source_size"], d["target"]) for d in docs} == {
            (size.sum(), docs[0]["target"])
        }
        assert docs[0]["target"] == pytest.approx(targets[source])
        assert rate @ size == pytest.approx(targets[source], rel=TOLERANCE)
        assert abs(copies @ size - targets[source]) <= size.max() / 2
        assert (np.abs(copies - rate) < 1).all() and copies.max() <= max_copies
        tilts = [
            math.log(r) / s for r, s in zip(rate, size) if 1e-200 < r < max_copies and s
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_tilted_rates_and_rounded_copies_approximate_targets(spark):
    rng = Random(0)
    weights = {"hot": 1, "small": 9, "grown": 3, None: 2, "starved": 0.01}
    sources = ["hot"] * 3000 + ["small"] * 40 + ["grown", None, "starved"] * 700
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ]
    docs_df = create_parameter_table(
        spark, rows, "doc_id long, source string, tokens long"
    )

    def mix(df):
        return mix_sources(
            df, create_weights_df(spark, weights), 0.8, 3, size=col("tokens")
        )

    sizes = {
        source: sum(size for _, key, size in rows if key == source)
        for source in weights
    }
    mixed_df = mix(docs_df)
    assert_balanced(records(mixed_df), redistribute_targets(sizes, weights, 0.8, 3), 3)
    repartitioned_df = mix(docs_df.repartition(5))
    assert tuples(mixed_df.select("doc_id", "copies")) == tuples(
        repartitioned_df.select("doc_id", "copies")
    )
    assert "ShuffleQueryStage" not in get_executed_plan(mixed_df)


def test_query_assigns_source_weights_round_robin(spark, medium_study):
    docs = {
        doc["doc_id"]: doc for doc in run_corpus_sql(medium_study, "FROM documents")
    }
    rows = [
        row | docs[row["doc_id"]]
        for row in records(queries.source_mix(spark, medium_study))
    ]
    assert len(rows) == len(docs)
    assert all(
        row["taken"] == row["copies"] * len(split_ascii_words(row["text"]))
        for row in rows
    )
    sizes = {
        key: sum(d["size"] for d in group)
        for (key,), group in group_rows(rows, "source").items()
    }
    weights = dict(zip(sorted(sizes), [3, 1, 2] * len(sizes)))
    assert_balanced(rows, redistribute_targets(sizes, weights, 1.5, 2), 2)


def test_short_documents_offset_rounding_error_of_long_document(spark):
    sizes = [50_000, *range(100, 300)]
    rows = [
        (1000 * s + n, str(s), size) for s in range(12) for n, size in enumerate(sizes)
    ]
    docs_df = create_parameter_table(
        spark, rows, "doc_id long, source string, tokens long"
    )
    weights_df = create_weights_df(spark, {str(source): 1 for source in range(12)})
    mixed_df = mix_sources(docs_df, weights_df, budget=1.25, size=col("tokens"))
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum(col("copies") * col("size"))
    )
    assert all(abs(tokens - target) <= 100 for _, target, tokens in totals_df.collect())


def test_handles_edge_case_rows(spark):
    rows = [(1, "a", "x y")] * 2 + [
        (None, "a", "x " * 500_000),
        (2, "unweighted", "x y z"),
    ]
    rows += [(3, "a", None), *((4, "blank", text) for text in BLANK_TEXTS)]
    docs_df = create_parameter_table(spark, rows, DOCS_SCHEMA)
    docs_df = with_conflicting_columns(
        docs_df, "size copies rate origin tilt cut weight"
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, {"a": 1, "blank": 1, "absent": 5}), 9, 2
    )
    assert tuples(
        mixed_df.select("doc_id", "size", "target", "copies", "origin", "tilt")
    ) == [
        *[(1, 2, 1_000_008, 2, "clash", "clash")] * 2,
        (2, 3, 0, 0, "clash", "clash"),
        (3, 0, 1_000_008, 1, "clash", "clash"),
        *[(4, 0, 0, 0, "clash", "clash")] * 3,
        (None, 500_000, 1_000_008, 2, "clash", "clash"),
    ]
    repeated_df = (
        repeat_by_copies(mixed_df).where("doc_id > 0").select("doc_id", "copy")
    )
    assert tuples(repeated_df) == [(1, 0), (1, 0), (1, 1), (1, 1), (3, 0)]


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(
        create_parameter_table(spark, [], DOCS_SCHEMA)
    ).isEmpty()
