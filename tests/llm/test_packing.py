import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.common import tokens
from orderloom.llm.packing import HarmonicPacker, Piece, pack_documents, sequence_pieces
from orderloom.llm.queries import packed_pieces, read_table
from tests.comparing import explain_plan
from tests.llm.helpers import generate_text, tokenizer_path

EDGE_CASE_STRINGS = [
    *"aZé1.,'s \n\t\r\x1c\x85\xa0 　😀中́",
    *["  ", " the", "n't", "...", "\n\n", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name, monkeypatch):
    for limit_name, size in {
        "CHUNK_BYTES": 200,
        "SLAB_BYTES": 1000,
        "KNOWN_BYTES": 50_000,
    }.items():
        monkeypatch.setattr(tokens, limit_name, size)
    rng = random.Random(1)
    texts = ["".join(rng.choices(EDGE_CASE_STRINGS, k=i % 50)) for i in range(15_000)]
    texts += ["x" * 500, " " * 500 + "y"] * 2
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    encoder = tokens.Encoder(tokenizer_path(name).read_text(encoding="utf-8"))
    for text, token_ids in zip(
        texts, encoder.encode(pa.array(["cut off", *texts])[1:]), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids, "<u4").tolist() == expected, repr(text)


@pytest.mark.parametrize("text", ["", "a", "é", " a"])
def test_encoder_handles_minimal_batches(text, ids_of):
    (token_ids,) = tokens.Encoder(tokenizer_path().read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert np.frombuffer(token_ids, "<u4").tolist() == ids_of(text)[:-1]


def packed(lengths, capacity=1024, num_classes=12, max_slack=16):
    packer = HarmonicPacker(capacity, num_classes, max_slack)
    documents = (Piece(n, size, 0, bytes(4 * size)) for n, size in enumerate(lengths))
    completed = [pieces for document in documents for pieces in packer.add(document)]
    return completed, list(packer.finish())


def test_size_class_packs_fixed_piece_count_per_sequence():
    completed, flushed = packed([500, 340, 1020, 335, 505, 330, 250], max_slack=1024)
    assert [[piece.length for piece in pieces] for pieces in completed] == [
        [1020],
        [500, 505],
        [340, 335, 330],
    ]
    assert [[piece.length for piece in pieces] for pieces in flushed] == [[250]]


def test_piece_exceeding_max_slack_is_split_to_next_size_class():
    _, (pieces,) = packed([700])
    assert sorted((piece.start, piece.length) for piece in pieces) == [
        (0, 512),
        (512, 188),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 100),
    st.integers(1, 20),
    st.integers(0, 30),
)
def test_every_token_is_packed_exactly_once_within_capacity(
    lengths, capacity, classes, max_slack
):
    completed, flushed = packed(lengths, capacity, classes, max_slack)
    positions_by_doc = defaultdict(list)
    for pieces in completed + flushed:
        assert 0 < sum(piece.length for piece in pieces) <= capacity
        for piece in pieces:
            assert piece.length
            positions_by_doc[piece.doc_id] += range(
                piece.start, piece.start + piece.length
            )
    assert [sorted(positions_by_doc[n]) for n in range(len(lengths))] == [
        list(range(n)) for n in lengths
    ]


def test_edge_case_documents_round_trip(frame, ids_of):
    texts = {
        1: None,
        2: "",
        3: generate_text(random.Random(2), 60_000),
        4: "😀 é\n",
        None: "no id",
    }
    rows = [
        (doc_id, text, "x", "y")
        for doc_id, text in [*texts.items(), (5, "a"), (5, "a")]
    ]
    docs_df = frame(
        rows, "doc_id long, text string, sequence_id string, partition string"
    )
    tokens_by_doc = defaultdict(list)
    for piece in sequence_pieces(pack_documents(docs_df)).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc.pop(5) == ids_of("a") * 2
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in texts.items()}


def test_empty_input_returns_no_sequences(frame):
    assert pack_documents(frame([])).count() == 0


def test_packs_corpus_contiguously_with_low_padding_and_no_shuffle(
    spark, corpus, ids_of
):
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, corpus, "documents").collect()
    }
    pieces_df = packed_pieces(spark, corpus)
    assert "Exchange" not in explain_plan(pieces_df)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(seq_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 1024 * len(seq_lengths)
    )
