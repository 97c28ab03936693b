import os
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellcohort.llm import queries, tokens
from cellcohort.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from cellcohort.llm.tokens import TextEncoder, WordEncoder
from cellcohort.workspace import create_parameter_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import group_rows, records, tuples

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(f"{TOKENIZER_DIR}/{queries.TOKENIZER_FILE}")
WORD_ENCODER = WordEncoder(TOKENIZER)


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def in_order(pieces: list[dict], offset_key: str) -> list[dict]:
    """Sort pieces by ``offset_key`` and assert that they are contiguous from 0."""
    pieces = sorted(pieces, key=lambda piece: piece[offset_key])
    ends = np.cumsum([piece["length"] for piece in pieces]).tolist()
    assert [piece[offset_key] for piece in pieces] == [0, *ends[:-1]]
    return pieces


def concat_token_ids(pieces: list[dict]) -> list[int]:
    return np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()


edge_case_fragments = st.sampled_from(
    [*" \t\n\x0b\xa0\x1c\x01'sΣİe\u0301\u1100\u1161.,!Éß×9😀\0", "<|endoftext|>", "'re"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(edge_case_fragments).map("".join), min_size=1
    )
)
def test_word_encoder_matches_full_text_encoding(texts):
    ids, offsets = WORD_ENCODER.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(ids_of, texts)
    ]


def test_word_encoder_rejects_tokenizer_without_word_boundaries():
    with pytest.raises(ValueError, match="word ends"):
        WordEncoder(Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json"))


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    encoder = WordEncoder(TOKENIZER)
    for text in (generate_text(Random(seed), 25) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_selects_best_fitting_piece_for_remaining_capacity():
    # After a piece with no loss tokens, a loss-heavy piece is preferred to a longer one with none.
    plan = fill_sequences(
        np.array([70, 30, 25]), np.array([70, 30, 0]), SequenceLimits(100, 4, 40), None
    )
    assert [(piece, sequence) for piece, *_, sequence, _ in plan] == [
        (0, 0),
        (2, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("max_gap", [None, 3])
def test_instruction_data_round_trips_within_sequence_limits(spark, max_gap):
    # Prompts and answers are synthetic.
    rng = Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=60)
    lengths = [0, 1, 2, 4, 8, 15, 70]
    rows = [
        (n, *(generate_text(rng, rng.choice(lengths)) for _ in "qa"))
        for n in range(300)
    ]
    rows += [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS, 300)]
    examples_df = create_parameter_table(
        spark, rows, "doc_id long, question string, text string"
    )
    examples_df = with_conflicting_columns(
        examples_df, "prompt start length ids pool offset"
    )
    path = f"{TOKENIZER_DIR}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder.load(spark, f"file://{path}")

    def pack(df):
        return pack_examples(
            df, encoder, 70_000, limits, "question", max_gap, pool_pieces=500
        )

    pieces = records(pack(examples_df))
    pieces_by_doc = group_rows(pieces, "doc_id")
    for doc_id, question, answer in rows:
        prompt_ids = ids_of(question, tokenizer)
        answer_ids = [*ids_of(answer, tokenizer), 70_000]
        doc_pieces = in_order(pieces_by_doc[doc_id,], "start")
        assert concat_token_ids(doc_pieces) == prompt_ids + answer_ids
        loss_mask = [
            i >= p["length"] - p["loss_tokens"]
            for p in doc_pieces
            for i in range(p["length"])
        ]
        assert loss_mask == [False] * len(prompt_ids) + [True] * len(answer_ids)
        assert (
            len(doc_pieces) == 1
            or max_gap
            or len(loss_mask) > 128
            or len(answer_ids) > 60
        )
    for sequence in group_rows(pieces, "sequence_id").values():
        assert (
            len(concat_token_ids(in_order(sequence, "offset"))) <= 128
            and len(sequence) <= 4
        )
        assert sum(piece["loss_tokens"] for piece in sequence) <= 60
    assert sorted(pieces, key=repr) == sorted(
        records(pack(examples_df.repartition(3))), key=repr
    )


def test_splitting_documents_avoids_half_empty_sequences(spark):
    packed_df = queries.standard_packing(
        create_documents_df(spark, ["a " * 1099] * 100)
    )
    assert packed_df.select("sequence_id").distinct().count() == 54


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = create_parameter_table(
        spark, [(7, "a b")] * 2 + [(None, None)], "doc_id long, text string"
    )
    packed_df = queries.standard_packing(docs_df)
    assert tuples(packed_df.select("doc_id", "length")) == [(7, 3), (7, 3), (None, 1)]
    assert queries.standard_packing(docs_df.limit(0)).isEmpty()


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs_df = spark.range(3000, numPartitions=30).selectExpr(
        "7 AS doc_id", "'a' AS text"
    )
    packed_df = pack_examples(
        docs_df, WORD_ENCODER, 1, SequenceLimits(segments=2048), pool_pieces=10
    )
    # Each pool is small enough to fit in a single sequence.
    sizes = [row["count"] for row in packed_df.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 290 and max(sizes) < 60


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = create_documents_df(spark, ["a b c", "a b c d e"])
    sequences_df = assemble_sequences(
        pack_examples(docs_df, WORD_ENCODER, 1, SequenceLimits(8)), 8, pad_id=300
    )
    actual = {row["padding"]: concat_token_ids([row]) for row in records(sequences_df)}
    assert actual == {0: [*ids_of("a b c"), 1], 2: [*ids_of("a b c d e"), 1, 300, 300]}


def test_query_packs_each_token_once_with_little_padding(spark, medium_study):
    pieces = records(queries.packed_pieces(spark, medium_study))
    pieces_by_doc = group_rows(pieces, "doc_id")
    for doc in run_corpus_sql(medium_study, "FROM documents"):
        ids = np.array([*ids_of(doc["text"]), 1], "<u4")
        doc_pieces = in_order(pieces_by_doc[doc["doc_id"],], "start")
        parts = np.split(ids, [piece["start"] for piece in doc_pieces[1:]])
        actual = [
            (piece["ids_crc32"], piece["length"], piece["doc_tokens"])
            for piece in doc_pieces
        ]
        assert actual == [(zlib.crc32(part), len(part), len(ids)) for part in parts]
    sequences = [
        in_order(group, "offset")
        for group in group_rows(pieces, "sequence_id").values()
    ]
    sequence_lengths = [
        sum(piece["length"] for piece in sequence) for sequence in sequences
    ]
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.99 * 2048
