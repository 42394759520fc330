"""Test the automaton-based tokenizer against the SentencePiece library and brute-force segmentation."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fitloom.llm import pieces
from tests.support import get_executed_plan, read_table_rows


def build_unigram_model(scores: dict[str, float]) -> bytes:
    model = sentencepiece_model_pb2.ModelProto()
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def best_segmentation_score(text: str, scores: dict[str, float]) -> float:
    totals = (
        scores[piece] + best_segmentation_score(text[len(piece) :], scores)
        for piece in scores
        if text.startswith(piece)
    )
    return max(totals, default=0.0)


def test_bpe_ids_match_sentencepiece_on_edge_case_strings(piece_model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(" \n\ra-=_.e1é😀漢▁", k=40)) for _ in range(500)]
    texts += [" " * n + "a" * n + " " * n for n in range(40)] + [
        "<s> <unk> <0x41>",
        Path(__file__).read_text(),
    ]
    model = pieces.SentencePieceModel(Path(piece_model).read_bytes())
    reference = SentencePieceProcessor(model_file=piece_model)
    assert [ids.tolist() for ids in model.encode(texts)] == reference.encode(texts)
    assert list(map(model.decode, model.encode(texts))) == reference.decode(
        reference.encode(texts)
    )


def test_unigram_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    vocabulary = {"a", "b", "▁"} | {
        "".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(40)
    }
    scores = {piece: -rng.randint(64, 4096) / 512 for piece in sorted(vocabulary)}
    model = pieces.SentencePieceModel(build_unigram_model(scores))
    reference = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    texts = ["".join(rng.choices("ab ", k=10)) for _ in range(200)]
    for text, ids in zip(texts, model.encode(texts)):
        assert sum(map(reference.get_score, ids.tolist())) == best_segmentation_score(
            text.replace(" ", "▁"), scores
        )
        assert model.decode(ids) == text


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_pieces_spanning_spaces_match_sentencepiece(kind):
    rng = random.Random(4)
    vocabulary = [*"abcde▁", "▁b", "a▁b", "▁c", "cd", "▁cd", "a▁", "ee", "▁▁"]
    model = sentencepiece_model_pb2.ModelProto.FromString(
        build_unigram_model({p: -1 - rng.random() for p in vocabulary})
    )
    model.trainer_spec.model_type = kind
    model_bytes = model.SerializeToString()
    texts = [
        "a c",
        *(
            "".join(rng.choices(["a", "b", "c", "d", " c", " b", "eea"], k=9))
            for _ in range(300)
        ),
    ]
    encoded = [
        ids.tolist() for ids in pieces.SentencePieceModel(model_bytes).encode(texts)
    ]
    assert encoded == SentencePieceProcessor(model_proto=model_bytes).encode(texts)


def test_piece_reached_via_output_link_can_be_selected():
    scores = {"a": -1, "b": -9, "c": -9, "ab": -1, "bc": -1, "abc": -5}
    assert next(
        pieces.SentencePieceModel(build_unigram_model(scores)).encode(["abc"])
    ).tolist() == [1, 5]


def test_consecutive_unknown_characters_encode_as_one_unk_token():
    model_bytes = build_unigram_model({"a": -1, "▁": -1})
    expected = SentencePieceProcessor(model_proto=model_bytes).encode("axyza x")
    assert (
        next(pieces.SentencePieceModel(model_bytes).encode(["axyza x"])).tolist()
        == expected
        == [1, 0, 1, 2, 0]
    )


def test_user_defined_pieces_are_not_split(piece_model):
    rng = random.Random(2)
    special_tokens = ["<turn>", "<turn>>", "\n", "▁[sep]"]
    texts = [
        "".join(
            rng.choices([*special_tokens, " [sep]", "<turn", " ", "a", "b", ">"], k=12)
        )
        for _ in range(300)
    ]
    for model_bytes in (
        Path(piece_model).read_bytes(),
        build_unigram_model({"a": -2, "b": -3, "ab": -4, "▁": -1, ">": -5}),
    ):
        extended = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        for token in special_tokens:
            extended.pieces.add(piece=token, type=extended.SentencePiece.USER_DEFINED)
        model = pieces.SentencePieceModel(extended.SerializeToString())
        reference = SentencePieceProcessor(model_proto=extended.SerializeToString())
        assert [ids.tolist() for ids in model.encode(texts)] == reference.encode(texts)
        assert list(map(model.decode, model.encode(texts))) == reference.decode(
            reference.encode(texts)
        )


def test_sample_document_token_ids_match_sentencepiece(spark, sample, piece_model):
    reference = SentencePieceProcessor(model_file=piece_model)
    expected = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    rows = pieces.tokenize_documents(spark, sample).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_edge_case_rows_round_trip_without_shuffle(
    odd_documents, odd_rows, piece_model
):
    docs = odd_documents.withColumns(
        {"token_ids": F.lit("old"), "ids": F.lit("mine"), "original": F.col("text")}
    )
    decoded = pieces.decode(pieces.encode(docs.coalesce(2), piece_model), piece_model)
    rows = decoded.collect()
    assert len(rows) == len(odd_rows) and all(
        row.text == row.original and row.ids == "mine" for row in rows
    )
    by_id = {row.doc_id: (row.token_ids, row.n_tokens, row.round_trip) for row in rows}
    assert by_id[1] == (None, None, None) and by_id[2] == ([], 0, True)
    assert "Exchange" not in get_executed_plan(decoded)


def test_very_long_word_is_not_truncated(piece_model):
    model = pieces.SentencePieceModel(Path(piece_model).read_bytes())
    text = "thean" * 100_000
    assert model.decode(next(model.encode([text]))) == text


def test_invalid_token_ids_decode_to_placeholders(spark, piece_model):
    encoded = spark.createDataFrame(
        [([1, 272, 2],), ([272, None, -1, 99_999],), ([3 + 0xFF],)],
        "token_ids array<int>",
    )
    texts = [
        row.text for row in pieces.decode(encoded.coalesce(1), piece_model).collect()
    ]
    assert texts == ["the", "the" + " ⁇ " * 3, "�"]


def test_empty_input_returns_no_rows(no_documents, piece_model):
    assert (
        pieces.decode(pieces.encode(no_documents, piece_model), piece_model).collect()
        == []
    )
