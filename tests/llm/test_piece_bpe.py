"""Piece encoding against the public library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from dailyseries.llm import piece_bpe

PARTS = ["▁", " ", "  ", "a", "in", "the", "1", "2", "\n", "é", "中", "\U0001F600", "\x00", "ing", "ation", "T", "'", "﷽", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_those_of_the_library(model_path):
    random.seed(7)
    texts = ["", " ", " a ", " " * 40 + "x" + " " * 17, "ab1 " * 50_000, "x" * 100_000,
             *("".join(random.choices(PARTS, k=random.randint(1, 40))) for _ in range(5000))]
    library, coder = sentencepiece.SentencePieceProcessor(model_file=model_path), piece_bpe.PieceCoder.from_file(model_path)
    ids, lengths = coder.encode(pa.array(texts))
    start = 0
    for text, n in zip(texts, lengths.tolist(), strict=True):
        own, start = ids[start:start + n], start + n
        assert own.tolist() == library.encode(text)
        assert coder.decode(own).decode() == library.decode(own.tolist())


def test_a_word_is_cut_anew_where_the_longest_pieces_do_not_fit():
    # "abc" is the longest piece at the start, but "cd" merges first and takes its last letter.
    scores = {" ": 0, "a": 0, "b": 0, "c": 0, "d": 0, "cd": -1, "ab": -2, "bc": -3, "abc": -4}
    coder = piece_bpe.PieceCoder(scores, {p: i for i, p in enumerate(scores)}, [0] * 256, len(scores))
    names = list(scores)
    assert [names[i] for i in coder.encode(pa.array(["abcd"]))[0].tolist()[3:]] == ["ab", "cd"]


def test_odd_rows_keep_their_other_columns(spark, model_path):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", None), (None, "two words", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = piece_bpe.encode(frame.withColumn("piece_ids", frame.kept), model_path).collect()
    assert sorted((r.kept or "", len(r.piece_ids)) for r in found) == [("", 0), ("x", 0), ("x", 0), ("y", 2)]
    assert piece_bpe.encode(frame.limit(0), model_path).collect() == []


def test_digests_describe_ids_and_text(spark, model_path, tmp_path):
    spark.createDataFrame([(5, "Über  all"), (6, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in piece_bpe.round_trip_digests(spark, str(tmp_path)).collect()}
    ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode("Über  all")
    assert found[5].n_tokens == len(ids) and found[5].decoded_sha256 == hashlib.sha256("Über  all".encode()).hexdigest()
    assert found[5].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found[6].n_tokens == 0 and found[6].ids_sha256 == hashlib.sha256(b"").hexdigest()
