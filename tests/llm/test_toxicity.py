"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic."""

from random import Random

import numpy as np
import pytest

from cellcohort.llm import queries
from cellcohort.llm.folding import TextNormalizer
from cellcohort.llm.toxicity import SMOOTHING_WORDS, ToxicityModel, fit_toxicity_model
from cellcohort.workspace import create_parameter_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
TEXT_NORMALIZER = TextNormalizer()


def scored(spark, model, texts, column="score"):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "density score toxic"
    )
    return [
        row[1]
        for row in sorted(model.score(docs_df).select("doc_id", column).collect())
    ]


@pytest.mark.parametrize(
    "disguised",
    ["IDIOT!!", "1d10t", "id!ot$$$", "іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭"]
    + ["ídi\u0301öt", "id\u200biot", "'ldiot'"],
)
def test_normalizes_obfuscated_words(disguised):
    assert TEXT_NORMALIZER([disguised, None, "$5 or 1007"]) == [
        " idiot ",
        " ",
        " 5 or 1007 ",
    ]


def test_matches_whole_words_and_phrases_unless_allowlisted(spark):
    model = ToxicityModel({"trash": 1, "Shut up": 2, "up": 0.25}, ["trash can"])
    cases = {
        "trash, TR4SH tra$h": (3, 3),
        "trashy thrash": (0, 2),
        "shut\n  up": (2.25, 2),
        "shut": (0, 1),
        "up": (0.25, 1),
        "trash in the tr@sh-can": (1, 5),
    }
    expected = [
        weight / (n_words + SMOOTHING_WORDS) for weight, n_words in cases.values()
    ]
    assert scored(spark, model, cases, "density") == pytest.approx(expected)


def test_stem_matches_by_prefix_and_counts_each_word_once(spark):
    model = ToxicityModel({"idiot*": 1, "idiotic": 0.5, "idiots": 2}, ["idiotype"])
    cases = {
        "idiot": 1,
        "1diotic": 1,
        "idiots": 2,
        "idiotype": 0,
        "vidiot": 0,
        "idio": 0,
    }
    expected = [weight / (1 + SMOOTHING_WORDS) for weight in cases.values()]
    assert scored(spark, model, cases, "density") == pytest.approx(expected)


def test_handles_edge_case_texts(spark):
    filler = generate_text(Random(0), 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{filler} idiot",
        filler + " idiot" * 9000,
        "you idiot",
        "you idiot",
    ]
    *clean, diluted, toxic_suffix, short, duplicate = scored(
        spark, ToxicityModel(), texts
    )
    assert len(set(clean)) == 1 and 0 < clean[0] < diluted < 0.1
    assert toxic_suffix > 0.7 and short == duplicate > 0.7
    assert scored(spark, ToxicityModel(), []) == []
    assert scored(spark, ToxicityModel({}, []), ["idiot"]) == clean[:1]


def test_fit_learns_new_terms_and_drops_benign_terms_despite_near_duplicates(spark):
    rng = Random(1)

    def make_text(toxic: int) -> str:
        toxic_terms = rng.choices(["grobnik", "zlurp", "vexmok"], k=3 * toxic)
        return " ".join([generate_text(rng, 120), "clown", *toxic_terms])

    labels = [int(i % 8 == 0) for i in range(400)]
    duplicated_text = make_text(1) + " kumquat" * 4
    rows = [(make_text(toxic), toxic) for toxic in labels] + [
        (None, 1),
        ("zlurp", None),
        ("", 0),
    ]
    rows += [(apply_random_edits(rng, duplicated_text, i % 2), 1) for i in range(200)]
    labelled_df = create_parameter_table(
        spark, [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA
    )
    model = fit_toxicity_model(with_conflicting_columns(labelled_df, "row word clean"))
    assert model.weights["grobnik"] > 0.9 and "ciown" not in model.weights
    assert [
        int(score >= 0.7) for score in scored(spark, model, map(make_text, labels))
    ] == labels
    assert (
        scored(spark, model, [f"{make_text(0)} grobniks zlurping vexmoked"])[0] >= 0.7
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b", 0), (None, "c", 0)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, rows):
    assert (
        fit_toxicity_model(create_parameter_table(spark, rows, LABELLED_SCHEMA))
        == ToxicityModel()
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_study):
    labels_df = queries.read_corpus_table(spark, medium_study, "labels")
    scores_df = queries.toxicity_scores(spark, medium_study)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert scores_df.count() == queries.read_corpus_table(spark, medium_study).count()
    assert np.mean(held_out_pdf.predicted == held_out_pdf.toxic) > 0.92
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
