import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from cellcohort.llm import key_tables, queries
from cellcohort.llm.ppm import fit_ppm
from cellcohort.llm.word_baseline import baseline_scores
from cellcohort.workspace import create_parameter_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_ascii_words,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)


class ReferencePPMCoder:
    """Byte-level reference implementation of PPM, using escape method C with exclusion."""

    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for length in range(order + 1):
                    self.followers[context[order - length :]][byte] += 1

    def steps(self, text: bytes) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + text + b"\xff"
        return [
            (padded[i : i + self.order], padded[i + self.order])
            for i in range(len(text) + 1)
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def reference_baseline(texts: list, train_texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_ascii_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    frequencies = [
        [counts[token] for token in [*split_ascii_words(text), None]] for text in texts
    ]
    scores = [
        sum(math.log10((count + 1) / smoothed_total) for count in row)
        for row in frequencies
    ]
    return [
        (len(row), sum(map(bool, row)), counts.total(), s)
        for row, s in zip(frequencies, scores)
    ]


def encode_utf8(texts: list) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def test_reference_coder_probabilities_sum_to_one():
    coder = ReferencePPMCoder([b"abracadabra", b"barbara"], 2)
    for context in (b"ab", b"ra", b"zz", b"za"):
        assert sum(
            coder.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, frequent_rows", [(0, 5), (3, 0), (5, 300), (6, 10**6)])
def test_code_lengths_match_reference_coder(spark, order, frequent_rows):
    rng = Random(order)
    train_texts = [
        generate_text(rng, 60, lang) for lang in ("en", "de") * 10
    ] + EDGE_CASE_TEXTS[:5]
    texts = [
        *train_texts[:3],
        generate_text(rng, 80),
        generate_text(rng, 40, "zz"),
        *EDGE_CASE_TEXTS,
    ]
    coder = ReferencePPMCoder(encode_utf8(train_texts), order)
    model = fit_ppm(
        with_conflicting_columns(
            create_documents_df(spark, train_texts), "key count node"
        ),
        order,
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "key total n_bytes"
    )
    actual = sorted(model.score(docs_df, frequent_rows).collect())
    assert [row.n_bytes for row in actual] == [
        len(text) + 1 for text in encode_utf8(texts)
    ]
    expected = [coder.score(text) for text in encode_utf8(texts)]
    assert [row.log10_probability for row in actual] == pytest.approx(expected)


def test_baseline_is_exact_when_counts_spill_and_most_words_are_joined(
    spark, monkeypatch
):
    monkeypatch.setattr(key_tables, "_TALLY_ROWS", 50)
    rng = Random(0)
    train_texts = [
        generate_text(rng, 400_000),
        *EDGE_CASE_TEXTS[:6],
        generate_text(rng, 300, "de"),
    ]
    texts = [*train_texts, generate_text(rng, 200, "de"), *EDGE_CASE_TEXTS]
    scores_df = baseline_scores(
        create_documents_df(spark, texts),
        create_documents_df(spark, train_texts),
        frequent_rows=100,
    )
    expected_rows = reference_baseline(texts, train_texts)
    for row, expected in zip(sorted(scores_df.collect()), expected_rows, strict=True):
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_untrained_model_handles_duplicate_ids_and_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_parameter_table(
        spark, [(1, "a b")] * 2 + [(None, None)], "doc_id long, text string"
    )
    model = fit_ppm(empty_df)
    actual = {
        row.doc_id: (row.n_bytes, row.bits_per_byte)
        for row in model.score(docs_df).collect()
    }
    assert actual == {1: (8, pytest.approx(8)), None: (1, pytest.approx(8))}
    assert set(baseline_scores(docs_df, empty_df).collect()) == {
        (1, 6, 0, 0, 0),
        (None, 1, 0, 0, 0),
    }
    assert model.score(empty_df).isEmpty()


def test_query_fits_on_training_split_only(spark, small_study):
    docs = run_corpus_sql(
        small_study, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2 for doc in docs]
    texts = [doc["text"] for doc in docs]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    coder = ReferencePPMCoder(
        [b" ".join(split_ascii_words(text)) for text in train_texts], 5
    )
    actual = sorted(queries.language_model_scores(spark, small_study).collect())
    assert [row.held_out for row in actual] == held_out
    for row, text, expected in zip(
        actual, texts, reference_baseline(texts, train_texts)
    ):
        assert row[2:6] == pytest.approx(expected, rel=1e-9)
        if row.held_out:
            assert row.score == pytest.approx(
                coder.score(b" ".join(split_ascii_words(text)))
            )
