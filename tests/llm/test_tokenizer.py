"""Test that token IDs match the SentencePiece library and decode back to the input text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from spokehouse.llm.tokenizer import DEFAULT_MODEL, Tokenizer
from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, create_corpus_df, drop_null_ids, words


def generate_random_documents(fragments):
    rng = random.Random(1)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(400)
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark, tokenizer):
    fragments = [
        " ",
        " ",
        " " * 9,
        "\n",
        "\t",
        "the",
        "ing",
        "a",
        "é",
        "ла",
        "梦",
        "𝔘",
        "<s>",
        "..",
        "7",
        "\x00",
    ]
    rows = [
        *generate_random_documents(fragments),
        (500, "ab" * 20_000),
        *EDGE_CASE_ROWS,
    ]
    reference = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    expected = [
        (n, ids, len(ids), True)
        for n, text in drop_null_ids(rows)
        for ids in [reference.encode(text or "")]
    ]
    tokenized_df = tokenizer.tokenize(create_corpus_df(spark, rows))
    assert collect_sorted_tuples(
        tokenized_df, "doc_id", "token_ids", "n_tokens", "round_trip"
    ) == sorted(expected)


def test_unigram_encoding_and_decoding_match_sentencepiece(spark, tmp_path):
    # The pieces and their scores are made up for the test.
    rng, model = random.Random(2), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    pieces = {
        prefix + word[:size]
        for word in words(1, 60, "abc")
        for prefix in ("", "▁")
        for size in (1, 2, 5)
    }
    for piece in sorted(pieces | {"▁"}):
        model.pieces.add(piece=piece, score=-rng.randrange(1_024, 8_192) / 1_024)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    rows = generate_random_documents([*"aaabbbccc ", "é"])
    reference = SentencePieceProcessor(f"{tmp_path}/unigram.model")
    tokenizer = Tokenizer(spark, tmp_path / "unigram.model")
    tokenized_df = tokenizer.tokenize(create_corpus_df(spark, rows)).withColumn(
        "decoded", tokenizer.decode("token_ids")
    )
    expected = [
        (n, ids, reference.decode(ids))
        for n, text in rows
        for ids in [reference.encode(text)]
    ]
    assert (
        collect_sorted_tuples(tokenized_df, "doc_id", "token_ids", "decoded")
        == expected
    )


def test_literal_word_boundary_marker_round_trips(spark, tokenizer):
    assert collect_sorted_tuples(
        tokenizer.tokenize(create_corpus_df(spark, [(1, "▁a ▁ b▁")])), "round_trip"
    ) == [(True,)]
    assert tokenizer.tokenize(create_corpus_df(spark, [])).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, tokenizer):
    letter_id = 3 + ord("A")
    invalid_byte_id = 3 + 0xFF
    id_lists = [
        None,
        [],
        [1, letter_id, 2],
        [invalid_byte_id],
        [letter_id, None, 10**6],
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n long, ids array<int>")
    decoded = [
        text
        for _, text in collect_sorted_tuples(
            ids_df.select("n", tokenizer.decode("ids"))
        )
    ]
    assert decoded == [None, "", "A", "\ufffd", "A ⁇  ⁇ "]
