"""Token ids of a corpus in a compact binary format: Simple-8b words with per-block offsets.

Ids are packed into 64-bit words.  The upper four bits of a word, its selector,
say how many values it holds and how wide each one is; a value of more than 60
bits follows as a raw word after an escape.  Values are grouped into blocks of
``BLOCK``, each starting at a known word, so blocks are packed and unpacked side
by side with array operations, and a reader can start at any block.

A file row holds a run of whole documents: their keys and lengths, the packed
words, the block offsets, and how many ids the partition held before it.
Documents are range-partitioned by key, so the order of partitions, rows and
documents is the order of keys.  Spark writes the rows as Parquet into the shared
folder, so a lost task leaves no half-written file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import Ragged, list_array, map_batches, portions, scratch_folder, split_words, sums_by_text

#: How many values a word holds and the width of each, by selector.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
             (3, 20), (2, 30), (1, 60))
COUNTS = np.array([*(count for count, _ in SELECTORS), 0, 1])
ESCAPE = 15
BLOCK = 512
#: Words that a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
FILE_SCHEMA = ("part int, ids_before long, doc_ids array<long>, n_tokens array<long>, "
               "block_offsets array<int>, words binary")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words that hold ``values`` (unsigned), and the offset of each block's first word."""
    values, n = values.astype(np.uint64), len(values)
    selector = np.full(n, ESCAPE)
    for s in range(len(SELECTORS) - 1, -1, -1):
        count, bits = SELECTORS[s]
        wide = np.zeros(n + count, np.int32)
        np.cumsum(values >> np.uint64(bits) > 0, out=wide[1:n + 1])
        wide[n + 1:] = wide[n]
        fits = wide[count:] == wide[:n]
        if not fits.any():
            break  # no run of more and narrower values fits either
        selector[fits] = s
    ends = np.minimum((np.arange(0, n, BLOCK) + BLOCK), n)
    at, starts = np.arange(0, n, BLOCK), np.zeros(n, bool)
    while len(at):  # one word of every block at a time
        starts[at] = True
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(starts)
    chosen = selector[starts]
    offsets = np.cumsum(1 + (chosen == ESCAPE)) - (1 + (chosen == ESCAPE))
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for s, (count, bits) in enumerate(SELECTORS):
        own = starts[chosen == s]
        if len(own):
            word = np.full(len(own), s, np.uint64) << np.uint64(60)
            for k in range(count):
                inside = own // BLOCK == (own + k) // BLOCK
                word |= np.where(inside, padded[own + k], np.uint64(0)) << np.uint64(k * bits)
            words[offsets[chosen == s]] = word
    raw = offsets[chosen == ESCAPE]
    words[raw], words[raw + 1] = np.uint64(ESCAPE) << np.uint64(60), values[starts[chosen == ESCAPE]]
    return words, offsets[starts % BLOCK == 0].astype(np.int32)


def unpack(words: np.ndarray, block_offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` put into ``words``."""
    values = np.zeros(n, np.uint64)
    at, word = np.arange(0, n, BLOCK), block_offsets.astype(np.int64)
    ends = np.minimum(at + BLOCK, n)
    if not (words >> np.uint64(60) == ESCAPE).any():
        # Every word is one of a known count, so all places follow from running sums.
        selector = (words >> np.uint64(60)).astype(np.int64)
        counts = COUNTS[selector]
        before = np.cumsum(counts) - counts
        block = np.searchsorted(word, np.arange(len(words)), side="right") - 1
        places = at[block] + before - before[word][block]
        _fill(values, words, selector, places, ends[block])
        return values
    while len(at):
        selector = (words[word] >> np.uint64(60)).astype(np.int64)
        escaped = selector == ESCAPE
        values[at[escaped]] = words[word[escaped] + 1]
        _fill(values, words[word], selector, at, ends)
        at, word = at + COUNTS[selector], word + 1 + escaped
        left = at < ends
        at, word, ends = at[left], word[left], ends[left]
    return values


def _fill(values: np.ndarray, words: np.ndarray, selector: np.ndarray, places: np.ndarray, ends: np.ndarray) -> None:
    for s, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(selector == s)
        if len(own):
            mask = np.uint64((1 << bits) - 1)
            for k in range(count):
                held = own[places[own] + k < ends[own]]
                values[places[held] + k] = (words[held] >> np.uint64(k * bits)) & mask


class WordTokenizer:
    """Encodes texts word by word with a tokenizer whose tokens never cross a space or line end."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._known: dict[str, bytes] = {}
        self._bar = self._ids("|")[0]

    @staticmethod
    @lru_cache(maxsize=2)
    def from_file(path: str) -> WordTokenizer:
        return WordTokenizer(path)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call: a bar between two of them marks where the ids of one end."""
        plain = [w for w in words if "|" not in w]
        for k in range(0, len(plain), 1000):
            part = plain[k:k + 1000]
            ids = self._ids(" | ".join([*part, ""]))
            ends = np.flatnonzero(ids == self._bar).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self._known[word] = data[start * 4:end * 4]
                start = end + 1
        self._known.update((w, self._ids(w).tobytes()) for w in words if "|" in w)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end``, and how many each text has."""
        numbers, counts, words = split_words(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "))
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn([w for w in words if w not in self._known])
        table = Ragged([*map(self._known.__getitem__, words), np.uint32(end).tobytes()], np.uint32)
        numbers = np.insert(numbers, np.cumsum(counts), len(words))
        return table.join(numbers), sums_by_text(table.lengths[numbers], counts + 1)


def _file_rows(batches: Iterable[pa.RecordBatch], tokenizer_path: str, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer, part, before = WordTokenizer.from_file(tokenizer_path), TaskContext.get().partitionId(), 0
    for batch in portions(batches, "text"):
        ids, lengths = tokenizer.encode(batch["text"], end)
        words, offsets = pack(ids)
        one = lambda x: list_array(x, np.array([len(x)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
             one(batch["doc_id"].to_numpy(zero_copy_only=False)), one(lengths), one(offsets),
             pa.array([words.tobytes()], pa.binary())],
            ["part", "ids_before", "doc_ids", "n_tokens", "block_offsets", "words"])
        before += len(ids)


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end: int = 1) -> None:
    """Tokenize ``doc_id, text`` and write the ids, documents in ascending order, to the new folder ``path``.

    Each document ends with the id ``end``; an empty or NULL text is that id alone.
    """
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    map_batches(ordered, lambda batches: _file_rows(batches, tokenizer_path, end), FILE_SCHEMA).write.parquet(path)


def _read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lengths = batch["n_tokens"][row].values.to_numpy()
            ids = unpack(np.frombuffer(batch["words"][row].as_buffer(), np.uint64),
                         batch["block_offsets"][row].values.to_numpy(), int(lengths.sum())).astype(np.int32)
            before = np.cumsum(lengths) - lengths + batch["start"][row].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][row].values, pa.array(before), list_array(ids, lengths)],
                ["doc_id", "start", "token_ids"])


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The file rows with ``start``, the number of ids in all files before each of them."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per written partition, so both the window and the broadcast stay small.
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("ids_before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, token_ids`` of every document, ``start`` counting the ids of all documents before it."""
    return map_batches(_placed(spark, path), _read_rows, "doc_id long, start long, token_ids array<int>")


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read_rows(batches):
        ids = [x.values.to_numpy() for x in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], pa.array([len(x) for x in ids], pa.int64()),
             pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_checksums(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer, path)
    return map_batches(_placed(spark, path), _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
