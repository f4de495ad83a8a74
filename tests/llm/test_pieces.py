import os
import random
import struct
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, transform, try_element_at

from platemart.errors import InputError
from platemart.llm.lattice import Lattice
from platemart.llm.pieces import (
    DEFAULT_MODEL_FILE,
    Vocabulary,
    alternative_ids,
    decode,
    encode_documents,
    load_vocabulary,
)
from platemart.llm.queries import piece_encodings
from platemart.sources.literals import create_literal_df
from tests.llm.samples import documents, collect_sorted, make_edge_case_documents
from tests.support import to_pandas_df, read_pandas_table


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def write_unigram_model(path, byte_fallback=True) -> str:
    """Write a SentencePiece model with synthetic pieces and scores as raw protobuf bytes and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(2)
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, 6)
            for byte in range(256)
            if byte_fallback
        ),
    ]
    pieces += [
        encode_piece(text, rng.uniform(-9, -2), 1)
        for text in "▁ a b c é ▁a ▁b ab bc ca abc ▁ab cé éa bca".split()
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    normalizer_spec = encode_field(1, b"identity") + b"\x20\x00"
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


def get_ranked_segmentations(spark, texts, vocabulary, n_best):
    """Return the n-best segmentations of each text as (ids, score) tuples, highest score first."""
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts))), vocabulary, n_best
    )
    alternatives = transform(
        "alternatives",
        lambda alt: F.struct(alternative_ids(col("ids"), alt), alt["score"]),
    )
    rows = encoded_df.withColumn("others", alternatives).orderBy("doc_id").collect()
    return [[(row.ids, row.score), *map(tuple, row.others)] for row in rows]


def test_n_best_matches_sentencepiece(spark, tmp_path):
    model_file = write_unigram_model(tmp_path / "made_up.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(4)
    texts = ["".join(rng.choices("aabbcc é€", k=rng.randint(1, 40))) for _ in range(80)]

    def sum_scores(ids):
        return sum(map(processor.get_score, ids))

    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, load_vocabulary(model_file), 6)
    ):
        expected = processor.nbest_encode_as_ids(text, 6)
        assert [sum_scores(ids) for ids, _ in actual] == pytest.approx(
            list(map(sum_scores, expected)), abs=1e-3
        )
        assert len({tuple(ids) for ids, _ in actual}) == len(actual)
        assert {processor.decode(ids) for ids, _ in actual} == {text}


def test_n_best_matches_brute_force_search(spark, vocabulary):
    piece_to_id = {
        piece: id_
        for id_, piece in enumerate(vocabulary.surfaces.to_pylist())
        if id_ not in vocabulary.byte_ids
    }

    def enumerate_scores(suffix: bytes):
        prefix_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return [
            vocabulary.scores[piece_to_id[suffix[:end]]] + tail_score
            for end in prefix_ends
            for tail_score in enumerate_scores(suffix[end:])
        ] or [0]

    texts = ["a", "the the the", "unbelievable", "Ça va, été", "x   y", "7"]
    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, vocabulary, 9)
    ):
        assert [score for _, score in actual] == sorted(
            enumerate_scores(f" {text}".encode()), reverse=True
        )[:9]
        assert all(vocabulary.scores[path].sum() == score for path, score in actual)


def test_best_and_alternative_segmentations_round_trip(spark, vocabulary):
    rows = make_edge_case_documents() + [
        (1, "  <s> two  spaces \n"),
        (2, "a" * 5000),
        (3, "梦想𒀀" * 20_000),
        (4, " "),
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    last_alternative_ids = coalesce(
        alternative_ids(col("ids"), try_element_at("alternatives", lit(-1))), "ids"
    )
    decoded_df = encoded_df.select(
        "doc_id",
        decode(col("ids"), vocabulary),
        decode(last_alternative_ids, vocabulary),
        "round_trip",
    )
    assert collect_sorted(decoded_df) == collect_sorted(
        (id_, text or "", text or "", True) for id_, text in rows
    )


def test_decode_handles_null_and_invalid_ids(spark, vocabulary):
    # Synthetic ids: null, control and out-of-range values, and an incomplete UTF-8 sequence.
    df = create_literal_df(
        spark,
        [(None,), ([],), ([1, 264, None, 2, -4, 99_999],), ([3 + 0xC3],)],
        "ids array<int>",
    )
    assert [row[0] for row in df.select(decode(col("ids"), vocabulary)).collect()] == [
        None,
        "",
        "a",
        "�",
    ]


def test_encode_handles_empty_input_and_null_text(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []
    assert collect_sorted(
        encode_documents(documents(spark, [(1, None)]), vocabulary)
    ) == [(1, [], 0.0, [], True)]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(InputError, match="byte fallback"):
        load_vocabulary(
            write_unigram_model(tmp_path / "made_up.model", byte_fallback=False)
        )


def test_query_ids_decode_with_sentencepiece_and_use_no_more_tokens(spark, small):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    actual = to_pandas_df(piece_encodings(spark, small)).merge(
        read_pandas_table(small, "documents"), how="right", on="doc_id"
    )
    assert (
        actual.round_trip.all()
        and [processor.decode(ids.tolist()) for ids in actual.ids]
        == actual.text.tolist()
    )
    assert actual.ids.map(len).sum() <= sum(
        map(len, processor.encode(actual.text.tolist()))
    )


def test_score_tie_prefers_shorter_final_piece(spark):
    pieces = {b"a": 256, b"c": 257, b"ab": 258, b"bc": 259}
    uniform_vocabulary = Vocabulary(
        pieces, list(range(256)), np.full(260, -1.0), leading_space=False
    )
    assert get_ranked_segmentations(spark, ["abc"], uniform_vocabulary, 2) == [
        [([258, 257], -2), ([256, 259], -2)]
    ]


@pytest.mark.parametrize("unit", ["=", "a", "thereinterestation", "éa梦𒀀"])
def test_long_string_paths_are_independent_of_batch_size(vocabulary, monkeypatch, unit):
    monkeypatch.setattr("platemart.llm.lattice._STRETCH_BYTES", 101)

    def solve_lattice(batch_size: int) -> tuple:
        strings = pa.array([(unit * 700)[:700].encode()] * batch_size)
        lattice = Lattice(
            strings, vocabulary.trie, vocabulary.byte_ids, vocabulary.scores
        )
        pieces, offsets = lattice.best_paths()
        top_paths = list(islice(lattice.ranked_paths([0]), 4))
        return (
            pieces[: offsets[1]].tolist(),
            lattice.best_scores[0],
            lattice.leads[0],
            top_paths,
        )

    *_, margin, paths = unbatched = solve_lattice(1)
    assert unbatched == solve_lattice(100) and margin == min(
        (score_gap for score_gap, _ in paths[1:]), default=np.inf
    )
