"""Tests for URL filtering. All URLs are synthetic."""

import numpy as np
import pytest

from cellcohort.llm import queries
from cellcohort.llm.url_examples import generate_starter_examples
from cellcohort.llm.url_filter import fit_url_model
from cellcohort.workspace import create_parameter_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_executed_plan


def pages(spark, urls):
    df = create_parameter_table(spark, enumerate(urls), "page_id long, url string")
    return with_conflicting_columns(df, "host path rule score verdict features")


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_starter_examples(spark))


def test_classifies_held_out_examples_accurately(spark, model):
    held_out_df = generate_starter_examples(spark, 4000).exceptAll(
        generate_starter_examples(spark)
    )
    predictions_pdf = model.judge(
        held_out_df.withColumnRenamed("verdict", "truth")
    ).toPandas()
    assert (predictions_pdf.verdict == predictions_pdf.truth).mean() > 0.95


def test_uses_host_and_path_features_and_allows_unknown_names(spark, model):
    expected = {
        "https://www.mega-casino.example/": "block",
        "http://qwzk.example.org/viagra-pills": "block",
        "https://www.village-bakery.example/opening-hours": "allow",
        "http://qwzk.example.org/en/12": "allow",
    }
    assert (
        dict(model.judge(pages(spark, expected)).select("url", "verdict").collect())
        == expected
    )


def test_parses_urls_and_matches_rules(spark, model):
    long_path = "x" * 200_000
    expected = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://net/#a?b": ("net", "/", "net/"),
        "http://casino-poker.org/fr/xxx": ("casino-poker.org", "/fr/xxx", "org/fr/"),
        "x://É.example.com/de/a://b\nc": (
            "É.example.com",
            "/de/a://b\nc",
            "example.com/de/",
        ),
        "http://a?b/c": ("a", "", None),
        f"http://a.net/{long_path}": ("a.net", f"/{long_path}", "net/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    predictions_df = model.judge(pages(spark, [*expected] * 2), queries.URL_RULES)
    rows = predictions_df.collect()
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.host, row.path, row.rule) == expected[row.url]
        assert row.verdict == queries.URL_RULES.get(row.rule, "allow")
    assert not any(
        node in get_executed_plan(predictions_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert model.judge(pages(spark, []), queries.URL_RULES).isEmpty()


def test_fit_converges_to_optimum(spark):
    rows = [("x://aaaa", "block")] * 3 + [
        ("x://aaaa", "allow"),
        (None, "allow"),
        ("x://b", None),
    ]
    labelled_df = create_parameter_table(spark, rows, "url string, verdict string")
    model = fit_url_model(labelled_df, penalty=0.5, tolerance=1e-9)
    url_score, null_score = (
        row.score for row in model.judge(pages(spark, ["x://aaaa", None])).collect()
    )
    # At the optimum, the penalty gradient equals the summed residuals: over the rows sharing
    # one unit feature vector for the coefficients, and over all rows for the intercept.
    assert 0.5 * np.linalg.norm(model.weights[:-1]) == pytest.approx(
        3 - 4 * url_score, abs=1e-3
    )
    assert 0.5 * model.weights[-1] == pytest.approx(
        3 - 4 * url_score - null_score, abs=1e-3
    )


def test_downsampling_is_independent_of_partitioning(spark, model):
    examples_df = generate_starter_examples(spark)
    weights, repartitioned_weights = (
        fit_url_model(df, max_examples=200).weights
        for df in (examples_df, examples_df.repartition(5))
    )
    assert np.array_equal(weights, repartitioned_weights)
    assert np.count_nonzero(weights) < np.count_nonzero(model.weights) / 2


def test_untrained_model_allows_all_urls(spark):
    model = fit_url_model(generate_starter_examples(spark, 0))
    assert (
        model.judge(pages(spark, ["http://casino.example/"])).first().verdict == "allow"
    )


def test_query_classifies_every_page(spark, small_study):
    rows = queries.url_verdicts(spark, small_study).collect()
    assert len(rows) == queries.read_corpus_table(spark, small_study, "pages").count()
    verdict_map = {True: "block", False: "allow"}
    assert all(
        r.verdict == queries.URL_RULES.get(r.rule, verdict_map[r.score > 0.5])
        for r in rows
    )
