"""Token ids against the tiktoken library, and exact round trips, on made-up texts."""

import os
import random

import pytest
import tiktoken
from pyspark.errors import PythonException

from adlens.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _texts():
    rng = random.Random(4)
    words = ["It's", "we'll", "THEY'RE", "straße", "naïve", "xqzzyv", "12345", "naïve-café", "日本語の文章", "Việt", "🙂🙂", "<|endoftext|>", "!!!"]
    spaces = [" ", "  ", "\n", "\t ", " ", "\r\n\r\n", ""]
    texts = ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.randrange(200))) for _ in range(60)]
    one_piece = "".join(rng.choice("abcde") for _ in range(20_000))  # longer than any matrix row
    return [None, "", " ", "\n" * 3000 + "x", "a" * 5000, "é" * 999, one_piece, "word " * 500_000 + "end ", *texts, texts[0], texts[0]]


def test_ids_and_round_trip(spark, vocabulary):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(vocabulary), special_tokens={})
    texts = _texts()
    # "ids" and "decoded" clash with names of the result.
    rows = [(None if i == 9 else i, text, "x", b"y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded binary").repartition(3)
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()}
    assert len(found) == len(texts)
    for doc_id, text, *_ in rows:
        assert found[doc_id].ids == library.encode_ordinary(text or ""), doc_id
        assert bytes(found[doc_id].decoded) == (text or "").encode()


def test_a_join_may_outrank_the_one_before(spark):
    # "abc" ranks before "ab", so it is built as soon as "ab" is; ties go to the left.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"ab": 257, b"aa": 258, b"aaa": 259}
    table = byte_pairs.pair_table(ranks)
    pieces = [b"xabcab", b"aaaaa", b"ab" * 200, b"aaaaa" * 60 + b"abc"]
    library = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.encode_pieces(pieces, ranks, table)
    assert found.values.tolist() == [i for piece in pieces for i in library.encode_ordinary(piece.decode())]


def test_null_ids_and_unknown_ids(spark, vocabulary):
    encoded = spark.createDataFrame([(1, None), (2, []), (3, [300, 301])], "doc_id long, ids array<int>")
    token = {rank: token for token, rank in byte_pairs.read_ranks(vocabulary).items()}
    found = {r.doc_id: r.decoded for r in byte_pairs.decode(encoded, vocabulary).collect()}
    assert found == {1: None, 2: b"", 3: token[300] + token[301]}
    with pytest.raises(PythonException, match="lacks some of the ids"):
        byte_pairs.decode(spark.createDataFrame([(1, [10**6])], "doc_id long, ids array<int>"), vocabulary).collect()


def test_no_rows(spark, vocabulary):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(nothing, vocabulary), vocabulary).isEmpty()
