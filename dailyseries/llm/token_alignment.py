"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes of a document.  A running sum of token sizes gives every token's end, and
a hash join on these ends (unique to a document and place) finds where both end together: there one group of tokens
stops and the next begins.  Between two neighbouring ends of any kind lies exactly one token of each side, so
the sorted ends are at the same time the list of all pairs of tokens that overlap, the links.

Links are counted per pair of ids, first within each Arrow batch, then by Spark.  The most frequent pairs, a
bounded number, go to every worker to describe the links of each document; links of other pairs are
joined to their counts in Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import Ragged, list_array, map_batches, portions, scratch_folder, small_batches, split_words, sums_by_text
from .byte_bpe import BytePairCoder
from .piece_bpe import PieceCoder

#: At most so many pairs of ids are sent to every worker.
FREQUENT_PAIRS = 1_000_000
PORTION = 1 << 21
#: Words whose groups are written out at a time, which bounds the memory for long texts.
WRITTEN = 1 << 16

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a_ids array<int>, b_ids array<int>")
RATED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "n_best long, count_sum long, others array<long>")


@lru_cache(maxsize=1)
def byte_level_coder(path: str) -> BytePairCoder:
    """The coder of a JSON tokenizer file with a byte-level vocabulary, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # The file writes bytes without a visible Latin-1 character as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in shown}
    alphabet |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {token["content"] for token in stored["added_tokens"]}
    return BytePairCoder({bytes(alphabet[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                          if token not in special})


class Aligner:
    """Groups and links between the tokens of a byte-level vocabulary (A) and of a piece model (B)."""

    def __init__(self, a: BytePairCoder, b: PieceCoder):
        self._a, self._b = a, b
        self._a_sizes = pa.array(a.tokens.lengths)
        self._b_sizes = pa.array(b.tokens.lengths)
        self._vocabulary = max(len(self._a_sizes), len(self._b_sizes))
        #: Every id as text before another id of its group, as the last A of a group, and as the last B.
        self._written = Ragged([b"%d%c" % (i, c) for c in b",|;" for i in range(self._vocabulary)])

    def tokenize(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """The A and B ids of every text with a space before it.

        A text is without tokens if it is NULL or empty, or if B does not keep its bytes: B writes the sign U+2581
        as a space, and as nothing else changes, the bytes are the same exactly if their number is.
        """
        texts = pc.fill_null(texts, "")
        b_ids = list_array(*self._b.encode(texts))
        sizes = pc.take(self._b_sizes, pc.list_flatten(b_ids)).to_numpy()
        kept = sums_by_text(sizes, pc.list_value_length(b_ids).to_numpy()) == pc.binary_length(texts).to_numpy() + 1
        kept = pa.array(kept)
        spaced = pc.binary_join_element_wise("", texts, " ")
        return list_array(*self._a.encode(pc.if_else(kept, spaced, ""))), pc.if_else(kept, b_ids, pa.scalar([], b_ids.type))

    def ends(self, ids: pa.ListArray, sizes: pa.Array, side: str) -> pa.Table:
        """Every token with its end, counted in bytes over all documents of the batch."""
        flat = pc.list_flatten(ids)
        return pa.table({"end": pc.cumulative_sum(pc.take(sizes, flat)), side: flat})

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Align every distinct word once, since both vocabularies start anew there, and join the words of each text."""
        texts = pc.fill_null(batch["text"], "")
        # White space at a border or longer than one space may form tokens of its own: such a text counts as one word.
        whole = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
        numbers, counts, words = split_words(pc.if_else(whole, "", texts))
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        numbers[(np.cumsum(counts) - counts)[rows]] = len(words) + np.arange(len(rows))
        sizes, written, links = self._align_words(pa.concat_arrays([pa.array(words, pa.string()), texts.take(pa.array(rows))]))
        # Without tokens for one of its words, a text has none at all.
        lost = sums_by_text((sizes[0] == 0)[numbers].astype(np.int64), counts) > 0
        numbers, counts = numbers[~np.repeat(lost, counts)], np.where(lost, 0, counts)
        n_a, n_b, n_groups, n_links = (pa.array(sums_by_text(size[numbers], counts)) for size in sizes)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], n_a, n_b, n_groups, n_links, pa.array(self._digests(written, numbers, counts), pa.string()),
             *(list_array(ids.join(numbers), n_links.to_numpy()) for ids in links)],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a_ids", "b_ids"])

    def _align_words(self, words: pa.Array) -> tuple[list[np.ndarray], Ragged, list[Ragged]]:
        """Per word the numbers of A and B tokens, groups and links, its groups as text, and the ids of its links."""
        a_ids, b_ids = self.tokenize(words)
        a, b = self.ends(a_ids, self._a_sizes, "a"), self.ends(b_ids, self._b_sizes, "b")
        joined = a.join(b, "end", join_type="full outer", use_threads=False).sort_by("end")
        a_ends, b_ends = (joined[side].is_valid().to_numpy() for side in "ab")
        closes = a_ends & b_ends
        n_a, n_b = (pc.list_value_length(ids).to_numpy().astype(np.int64) for ids in (a_ids, b_ids))
        # A word's links end with its last A token, which is the last of a group.
        stops = np.append(0, np.flatnonzero(a_ends) + 1)[np.cumsum(n_a)]
        n_links = np.diff(stops, prepend=0)
        n_groups = np.diff(np.append(0, np.cumsum(closes))[stops], prepend=0)
        tokens = self._in_groups(joined, a_ends, b_ends, closes)
        sizes = sums_by_text(self._written.lengths[tokens], n_a + n_b)
        return ([n_a, n_b, n_groups, n_links], Ragged.of(self._written.join(tokens), sizes),
                [Ragged.of(pc.fill_null_backward(joined[side]).to_numpy(), n_links) for side in "ab"])

    def _in_groups(self, joined: pa.Table, a_ends: np.ndarray, b_ends: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Entries of ``_written`` for all tokens: group by group, A before B."""
        group = np.cumsum(closes) - closes
        n_groups = int(closes.sum())
        in_a, in_b = (np.bincount(group[ends], minlength=n_groups) for ends in (a_ends, b_ends))
        out = np.empty(int(in_a.sum() + in_b.sum()), np.int64)
        for side, ends, others, last in (("a", a_ends, np.cumsum(in_b) - in_b, 1), ("b", b_ends, np.cumsum(in_a), 2)):
            places = np.arange(ends.sum()) + others[group[ends]]
            out[places] = joined[side].drop_null().to_numpy() + np.where(closes[ends], last * self._vocabulary, 0)
        return out

    def _digests(self, written: Ragged, numbers: np.ndarray, counts: np.ndarray) -> Iterator[str]:
        start = 0
        for n in counts.tolist():
            digest, stop = hashlib.sha256(), start + n
            for k in range(start, stop, WRITTEN):
                part = written.join(numbers[k:min(k + WRITTEN, stop)])
                digest.update((part[:-1] if k + WRITTEN >= stop else part).tobytes())
            yield digest.hexdigest() if n else ""
            start = stop


def _align(batches: Iterable[pa.RecordBatch], byte_level_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    a, b = byte_level_coder(byte_level_path), PieceCoder.from_file(piece_path)
    aligner = Aligner(a, b)
    for batch in portions(batches, "text", PORTION):
        yield aligner.align(batch)
    a.forget()  # the stages that follow need the memory
    b.forget()


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (pc.list_flatten(batch[side]).to_numpy().astype(np.int64) for side in ("a_ids", "b_ids"))
    return a << 32 | b


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "a_ids", PORTION):
        counts = pa.table({"pair": _pairs(batch)}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["pair", "n"]).to_batches()


def _rate(batches: Iterable[pa.RecordBatch], frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per document the sums over its links of frequent pairs, and its other links."""
    known, counts, best = frequent.value
    row = TaskContext.get().partitionId() << 40
    for batch in portions(batches, "a_ids", PORTION):
        links = pa.array(_pairs(batch)).dictionary_encode()
        pairs, numbers = links.dictionary.to_numpy(), links.indices.to_numpy()
        at = np.searchsorted(known, pairs).clip(max=max(0, len(known) - 1))
        found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
        n_links = batch["n_links"].to_numpy()
        of_links = lambda values: sums_by_text(np.where(found, values[at], 0)[numbers], n_links) if len(known) else n_links * 0
        others = ~found[numbers]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(batch.num_rows)), *batch.columns[:6], pa.array(of_links(best.astype(np.int64))),
             pa.array(of_links(counts)), list_array(pairs[numbers[others]], sums_by_text(others.astype(np.int64), n_links))],
            ["row", *batch.schema.names[:6], "n_best", "count_sum", "others"])
        row += batch.num_rows


def align(documents: DataFrame, byte_level_path: str, piece_path: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of ``doc_id, text``.  Returns the documents and the pairs of ids.

    Documents: counts of tokens, groups and links, the digest of the groups (ids of a group with commas, A and B
    parted by a bar, groups by a semicolon), and the ids ``a_ids[i], b_ids[i]`` of link i.  NULL and empty texts have
    no tokens, nor have texts with the sign U+2581; their digest is empty.  Repeated rows count each time.
    Pairs: ``pair`` (A id * 2**32 + B id), ``n`` links that hold it, and ``best``, whether no other pair of its
    B id has more.  ``folder`` is a new folder for both tables.
    """
    spark = documents.sparkSession

    def written(frame: DataFrame, name: str) -> None:
        with small_batches(spark):
            frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")

    written(map_batches(documents.select(F.col("doc_id").cast("long"), "text"),
                        lambda batches: _align(batches, byte_level_path, piece_path), ALIGNED), "aligned")
    aligned = spark.read.schema(ALIGNED).parquet(f"{folder}/aligned")
    counts = map_batches(aligned.select("a_ids", "b_ids"), _count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    written(counts, "counts")
    counts = spark.read.schema("pair long, n long").parquet(f"{folder}/counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))  # one row per B id, so bounded by its vocabulary
    return aligned, counts.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Aligned documents with ``n_best``, their links of a best pair, and ``count_sum``, their pairs' counts added up."""
    spark = aligned.sparkSession
    frequent = pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(frequent[name].to_numpy() for name in ("pair", "n", "best")))
    with small_batches(spark):
        map_batches(aligned, lambda batches: _rate(batches, shared), RATED).write.parquet(f"{folder}/rated")
    rated = spark.read.schema(RATED).parquet(f"{folder}/rated")
    more = (rated.select("row", F.explode("others").alias("pair")).join(pairs, "pair").groupBy("row")
            .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_sum")))
    plus = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return rated.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    home = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    folder = scratch_folder(spark, "alignment")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rate_links(*align(documents, f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model", folder), folder)
