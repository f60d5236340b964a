import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from airstrata.llm.piece_lattice import (
    PieceLattice,
    find_boundary_states,
    max_plus,
    read_model,
)
from airstrata.llm.queries import token_round_trip, get_tokenizer_path
from airstrata.llm.rows import read_table
from airstrata.llm.tokenization import decode, encode
from tests.llm.texts import generate_text

TEXT_FRAGMENTS = [
    "the",
    "tion",
    "a",
    "aa",
    " ",
    "   ",
    "\n",
    "é",
    "😀",
    "漢字",
    "<s>",
    "--",
    ".",
    "0",
    "\x00",
]
TEXTS = [
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed))
        for seed in range(1, 60)
    ),
    *[" " * 150, "a" * 150, "=" * 99, "internationalization" * 9],
]


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_tokenizer_path()))


def tokenize_in_chunks(lattice: PieceLattice, text: str, chunk_size: int) -> list[int]:
    chunks = lattice.chunks(lattice.normalized(text), chunk_size)
    states = find_boundary_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return np.concatenate(
        list(map(lattice.backtrace, chunks, states, states[1:]))
    ).tolist()


def test_max_plus_product_is_associative():
    rng = np.random.default_rng(0)
    a, b, c = (
        rng.choice([-np.inf, -3, -2, 0], shape) for shape in [(2, 5), (5, 4), (4, 3)]
    )
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


@pytest.mark.parametrize("size", [1, 3, 17, 1000])
def test_chunked_tokenization_matches_sentencepiece(library, size):
    lattice = PieceLattice(get_tokenizer_path().read_bytes())
    assert [
        tokenize_in_chunks(lattice, text, size) for text in TEXTS
    ] == library.encode(TEXTS)


def test_unigram_model_finds_highest_scoring_path():
    model_proto = read_model(get_tokenizer_path().read_bytes())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    rng = random.Random(0)
    for piece in model_proto.pieces:
        piece.score = -rng.randint(1, 200) if piece.type == piece.NORMAL else 0
    model_bytes = model_proto.SerializeToString()
    lattice = PieceLattice(model_bytes)
    unigram = SentencePieceProcessor(model_proto=model_bytes)
    for text in TEXTS:
        best_score = sum(map(unigram.get_score, unigram.encode(text)))
        unchunked_ids = lattice.encode([lattice.normalized(text)])[0].as_py()
        for ids in (unchunked_ids, tokenize_in_chunks(lattice, text, 5)):
            assert (sum(map(unigram.get_score, ids)), unigram.decode(ids)) == (
                best_score,
                text,
            )


def test_rejects_model_without_byte_fallback():
    model_proto = read_model(get_tokenizer_path().read_bytes())
    model_proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceLattice(model_proto.SerializeToString())


def test_edge_cases_match_sentencepiece_and_round_trip(corpus, library):
    long_text = generate_text(1, 9_000)
    rows = [
        *enumerate([*TEXTS, "", None, long_text]),
        (None, long_text),
        *[(900, "twice " * 40)] * 2,
    ]
    encoded_df = encode(corpus(rows), get_tokenizer_path(), chunk_size=120)
    decoded_rows = decode(encoded_df, get_tokenizer_path()).collect()
    expected = [
        (doc_id, text, None if text is None else library.encode(text))
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, row.text, row.token_ids) for row in decoded_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {(row.text_hash, row.number) for row in decoded_rows} == {
        ("own text_hash", "own number")
    }
    assert all(row.round_trips for row in decoded_rows)


def test_flags_text_that_fails_round_trip(corpus):
    docs_df = corpus(enumerate(["a\u2581b", "a\u2581b" * 20]))
    encoded_df = encode(docs_df, get_tokenizer_path(), chunk_size=30)
    assert [row.round_trips for row in encoded_df.collect()] == [False, False]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    sequences = [[1, *(rng.randrange(3, 600) for _ in range(n)), 2] for n in range(60)]
    rows = [(ids,) for ids in [*sequences, [300, None, -1, 10**6]]]
    decoded_rows = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), get_tokenizer_path()
    ).collect()
    assert [row.text for row in decoded_rows] == library.decode(
        [*sequences, [300, 0, 0, 0]]
    )


def test_empty_input_returns_no_rows(corpus):
    assert (
        decode(encode(corpus([]), get_tokenizer_path()), get_tokenizer_path()).collect()
        == []
    )


def test_sample_data_round_trips(spark, sample_dir, library):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = token_round_trip(spark, sample_dir).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.token_ids for row in actual} == expected
    assert all(row.round_trips for row in actual)
