"""Token alignment against a plain recomputation with the public libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dailyseries.llm import token_alignment
from dailyseries.llm.batches import scratch_folder

TEXTS = [None, "", " ", "hello world", "hello world", "Über  naïve\n\ttokenization 12345", "a▁b", "</s> <|endoftext|> <0x0A>",
         "\U0001F600 unknown ﷽ signs", "x" * 300, "internationalization " * 50]


def expected(texts):
    home = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{home}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{home}/piece_bpe_32k.model")

    def cut(text):
        whole = (" " + text).encode()
        a = byte_level.encode(" " + text, add_special_tokens=False)
        a_ends = [len((" " + text)[:end].encode()) for _, end in a.offsets]
        b = pieces.encode(text)
        size = lambda i: 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
        b_ends = [sum(map(size, b[:k + 1])) for k in range(len(b))]
        return (a.ids, a_ends, b, b_ends) if b_ends[-1] == len(whole) else ([], [], [], [])

    rows = [cut(t) if t else ([], [], [], []) for t in texts]
    links = [[(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
              if max(([0] + ae)[i], ([0] + be)[j]) < min(ae[i], be[j])] for a, ae, b, be in rows]
    counts = Counter(x for own in links for x in own)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for (a, ae, b, be), own in zip(rows, links, strict=True):
        groups, start = [], 0
        for end in sorted(set(ae) & set(be)):
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end)
            groups.append(f"{inside(a, ae)}|{inside(b, be)}")
            start = end
        yield (len(a), len(b), len(groups), len(own), sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 3, 0])
def test_groups_and_links_equal_a_plain_recomputation(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    texts = [t for t in TEXTS if t is None or "\U0001F600" not in t]  # the library gives no ends inside a character
    home, folder = os.environ["TOKENIZER_DIR"], scratch_folder(spark, "test")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS pair", "2 AS n").repartition(3)
    aligned, pairs = token_alignment.align(frame, f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model", folder)
    found = sorted(token_alignment.rate_links(aligned, pairs, folder).collect())
    assert [tuple(r)[1:] for r in found] == list(expected(texts))


def test_every_text_keeps_its_bytes_and_an_empty_table_stays_empty(spark, tmp_path):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    frame.write.parquet(f"{tmp_path}/some/documents.parquet")
    frame.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    found = {r.doc_id: r for r in token_alignment.document_alignments(spark, f"{tmp_path}/some").collect()}
    assert sorted(i for i, r in found.items() if not r.n_a) == [0, 1, 6]
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups for r in found.values())
    assert token_alignment.document_alignments(spark, f"{tmp_path}/none").collect() == []
