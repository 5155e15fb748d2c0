"""Tests for count-only Viterbi against the `tokenizers` Unigram model run on unsplit texts."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from eventmill.llm import plans
from eventmill.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import table_rows


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    min_score = min(scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256) if byte_fallback
    ]
    return Unigram(
        [("\U0010ffff", min_score), *byte_pieces, *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def model_path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library_count(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    # Skip the first 259 IDs: three special tokens and 256 byte tokens.
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in range(259, len(processor))
    }
    model = build_reference_model(scores, byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def get_token_counts(counter: UnigramCounter, texts: list[str]) -> list[int]:
    return counter.count(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def test_sample_token_counts_match_reference(spark, corpus_dir, library_count):
    docs = table_rows(corpus_dir, "documents")
    expected = {row["doc_id"]: library_count(row["text"]) for row in docs}
    assert dict(plans.unigram_token_counts(spark, corpus_dir).collect()) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    scores=st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.5, -30.0]),
        min_size=1,
    ),
    texts=st.lists(st.text("aab é?🌱", max_size=30), max_size=20),
    byte_fallback=st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = build_reference_model(scores, byte_fallback)
    expected = [len(model.tokenize(text)) for text in texts]
    assert get_token_counts(UnigramCounter(scores, byte_fallback), texts) == expected


def test_counts_match_sentencepiece_in_unigram_mode(model_path):
    # Appending these bytes to the serialized model overrides its type to unigram.
    unigram_proto = Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    unigram = SentencePieceProcessor(model_proto=unigram_proto)
    # Use short texts only, since SentencePiece accumulates scores in single precision.
    texts = [
        generate_prose(random.Random(seed), 40).replace("\n", " ")
        for seed in range(200)
    ]
    counter = UnigramCounter.from_sentencepiece(model_path)
    assert get_token_counts(counter, texts) == [
        len(unigram.encode(text)) for text in texts
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert get_token_counts(UnigramCounter(scores), ["abcd"]) == [3]


def test_counts_all_tokens_in_edge_case_duplicate_and_long_texts(
    spark, model_path, library_count
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_prose(random.Random(1), 100_000),
        "a" * 50_000,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, texts, [None] * len(texts)), "n_tokens row"
    )
    result_df = count_tokens(docs, UnigramCounter.from_sentencepiece(model_path))
    assert result_df.columns == docs.columns
    assert [row.n_tokens for row in result_df.collect()] == list(
        map(library_count, texts)
    )


def test_empty_input_produces_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), UnigramCounter({"a": -1.0})
        ).collect()
        == []
    )
