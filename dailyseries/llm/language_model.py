"""Language-model scores of documents: prediction by partial matching over bytes, and word frequencies.

The byte model is a trie of contexts up to five bytes deep.  A byte is predicted from the longest context that it
followed in training; for each longer one the escape probability is paid, spread over the bytes that the longer
context has not seen.  Contexts of up to two bytes fit one table.  Spark counts the longer ones and turns them into a
weight for each string of four to six bytes, so that a text's score is the sum over all strings in it.

Strings and words grow in number with the corpus.  The most frequent ones, a bounded number, go to every
worker; occurrences of the others are joined to their weights and counts in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import list_array, map_batches, portions, scratch_folder
from .word_hashes import text_bytes, word_hashes

#: Bytes that stand before a text and at its end; they never occur in UTF-8.
BORDER, STOP = 255, 254
#: Longest string of the trie: a context and the byte after it.
DEPTH = 6
#: Strings of four bytes and more belong to the trie if training texts hold them at least so often.
STRING_COUNT = 2
#: At most so many strings are sent to every worker.
FREQUENT_STRINGS = 4_000_000
#: At most so many words are sent to every worker.
FREQUENT_WORDS = 500_000
#: Distinct words, and strings, that a task gathers before it passes their counts on.
GATHERED_WORDS = 1_500_000
PORTION = 1 << 21
#: Strings looked up at a time.
BLOCK = 1 << 18
END = np.uint64(0)  # the hash that stands for the end of a text


def byte_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends a number made of it and the bytes before it, ``DEPTH`` in all.

    Before each text stand ``DEPTH`` borders.  The numbers that end in a border predict nothing; one of them a text,
    ``STARTS``, holds borders alone.  Also returns how many numbers each text has, those of its borders included.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets) + DEPTH + 1
    stream = np.full(lengths.sum() + DEPTH - 1, BORDER, np.uint8)
    ends = np.cumsum(lengths) + DEPTH - 2
    stream[:DEPTH - 1], stream[ends] = STOP, STOP
    inside = stream == BORDER
    for k in range(DEPTH):
        inside[ends + 1 - lengths + k] = False
    stream[inside] = data
    strings = np.zeros(len(stream) - DEPTH + 1, np.int64)
    for k in range(DEPTH):
        strings <<= 8
        strings |= stream[k:k + len(strings)]
    return strings, lengths


STARTS = (1 << 8 * DEPTH) - 1


def byte_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends as a number with the two bytes before it, and how many per text."""
    strings, lengths = byte_strings(texts)
    return strings[strings & 255 != BORDER] & 0xFFFFFF, lengths - DEPTH


class ByteModel:
    """Log10 probabilities of a byte after two others, from counts of byte triples."""

    def __init__(self, triples: np.ndarray, counts: np.ndarray):
        third = np.zeros(1 << 24, np.float32)
        third[triples] = counts
        third = third.reshape(256, 256, 256)
        second = third.sum(axis=0, dtype=np.float64)
        first = second.sum(axis=0)
        seen1, seen2 = first > 0, second > 0
        # Order 0 and below, for a byte that the contexts before have not seen: exclusion depends on the previous byte.
        low = self._level(np.where(seen2, 0, first), np.log10(1 / np.maximum(1, (~seen1).sum())))
        self.table = np.empty((256, 256, 256), np.float32)
        for a in range(256):
            middle = self._level(np.where(third[a] > 0, 0, second), low)
            self.table[a] = self._level(third[a].astype(np.float64), middle)
        self.table = self.table.reshape(-1)

    @staticmethod
    def _level(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Rows of contexts: counts of the bytes not excluded, and the log probabilities after an escape."""
        total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore"):
            escape = np.where(distinct > 0, np.log10(distinct) - np.log10(np.maximum(total + distinct, 1)), 0)
            own = np.log10(counts) - np.log10(np.maximum(total + distinct, 1))
        return np.where(counts > 0, own, escape + shorter)


class StringWeights:
    """Weights of strings in a hash table with linear probing, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self._size = np.uint64(len(keys) * 3 // 2 + 1)
        slots = self._slot(keys)
        order, each = np.argsort(slots, kind="stable"), np.arange(len(keys))
        places = each + np.maximum.accumulate(slots[order] - each)
        end = max(int(self._size), *(places[-1:] + 1)) + 1 if len(keys) else 2
        self._keys, self._weights = np.full(end, -1, np.int64), np.zeros(end, np.float32)
        self._keys[places], self._weights[places] = keys[order], weights[order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return ((mixed * self._size) >> np.uint64(32)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each key, 0 if it has none, and whether it has one."""
        slots = self._slot(keys)
        pending = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] >= 0))
        while len(pending):
            slots[pending] += 1
            there = self._keys[slots[pending]]
            pending = pending[(there != keys[pending]) & (there >= 0)]
        known = self._keys[slots] == keys
        return np.where(known, self._weights[slots], 0), known


def _sized(string: np.ndarray | Column, size: int) -> np.ndarray | Column:
    """The last ``size`` bytes of a string, as a number that no string of another size has."""
    last = (1 << 8 * size) - 1
    return (string.bitwiseAND(F.lit(last)) if isinstance(string, Column) else string & last) + (size << 48)


def string_weights(strings: DataFrame, triples: np.ndarray, table: np.ndarray, folder: str) -> DataFrame:
    """``key, weight, n`` for all strings of the trie, from the counts ``key, n`` of strings of ``DEPTH`` bytes.

    ``table`` holds the log probabilities of ``triples``.  A string's weight is how much more likely its last byte is
    after the whole context than after one that is a byte shorter, plus what the next byte pays to leave the string as
    its context.  Keys are those of ``_sized``; for contexts of three bytes there is only that payment.
    """
    spark = strings.sparkSession
    shorter = spark.createDataFrame(pa.table({"suffix": _sized(triples, 3), "p": 10.0 ** table[triples].astype(float)}))
    parts = []
    for size in range(4, DEPTH + 1):
        nodes = strings.groupBy(_sized(F.col("key"), size).alias("key")).agg(F.sum("n").alias("n")).where(F.col("n") >= STRING_COUNT)
        context = Window.partitionBy("context")
        seen, distinct = F.sum("n").over(context), F.count("*").over(context)
        # What the escape leaves to the shorter context is shared by the bytes not seen here.
        left = F.greatest(1 - F.sum("p").over(context), F.lit(1e-6))
        nodes.select("key", "n", _sized(F.shiftright("key", 8), size - 1).alias("context"),
                     _sized(F.col("key"), size - 1).alias("suffix")).join(shorter, "suffix").select(
            "key", "n", "context", (F.col("n") / (seen + distinct)).alias("own"), "p", seen.alias("seen"),
            F.log10(distinct / (seen + distinct) / left).alias("escape")).write.parquet(f"{folder}/{size}")
        nodes = spark.read.parquet(f"{folder}/{size}")
        shorter = nodes.select(F.col("key").alias("suffix"), F.col("own").alias("p"))
        parts += [nodes.select("key", (F.log10("own") - F.log10("p") - F.col("escape")).alias("weight"), "n"),
                  nodes.groupBy(F.col("context").alias("key")).agg(F.first("escape").alias("weight"), F.first("seen").alias("n"))]
    return reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.sum("weight").alias("weight"), F.max("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> int:
    """The least count with which no more than ``most`` rows remain, from how many rows have each order of magnitude."""
    step = F.floor(F.log2("n") * 8)
    held = 0
    for size_class, size in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += size
        if held > most:
            return int(2 ** ((size_class + 1) / 8)) + 1
    return 0


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and byte strings (kind 1) in the texts of a task."""
    rows = lambda kind, keys, counts: pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])
    gathered = {0: [], 1: []}

    def add(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = gathered[kind]
        parts.append((keys, counts))
        if sum(len(k) for k, _ in parts) > GATHERED_WORDS:
            merged = _merge(*zip(*parts, strict=True))
            parts[:] = [merged]
            if len(merged[0]) > GATHERED_WORDS // 2:
                yield rows(kind, *merged)
                parts.clear()

    for batch in portions(batches, "text", PORTION):
        hashes, _ = word_hashes(batch["text"])
        own, n = np.unique(np.append(hashes, END), return_counts=True)
        n[own == END] += batch.num_rows - 1
        yield from add(0, own, n)
        strings, _ = byte_strings(batch["text"])
        for k in range(0, len(strings), PORTION):
            part = strings[k:k + PORTION]
            yield from add(1, *np.unique(part[part & 255 != BORDER], return_counts=True))
    for kind, parts in gathered.items():
        if parts:
            yield rows(kind, *_merge(*zip(*parts, strict=True)))


def _string_sums(strings: np.ndarray, table: np.ndarray, weights: StringWeights,
                 whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per string the sum of its suffixes' weights; unless ``weights`` is the whole trie also the suffixes not in it, and whose they are."""
    sums = table[strings & 0xFFFFFF].astype(np.float64)
    at = np.flatnonzero((strings & 255 != BORDER) | (strings == STARTS))
    sums[(strings & 255 == BORDER) & (strings != STARTS)] = 0
    others, owners = [], []
    for size in range(4, DEPTH + 1):
        keys = _sized(strings[at], size)
        found, known = weights.find(keys)
        sums[at] += found
        if whole:  # a string has no weight if its suffix has none
            at = at[known]
        else:
            others.append(keys[~known])
            owners.append(at[~known])
    return sums, *(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (others, owners))


def _score(batches: Iterable[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per text the sums over its frequent words and strings, and its other words and strings."""
    table, weights, whole, words, logs = shared.value
    row = TaskContext.get().partitionId() << 40
    sums = lambda values, lengths: np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(lengths))])
    for batch in portions(batches, "text", PORTION):
        hashes, n_words = word_hashes(batch["text"])
        hashes, n_words = np.insert(hashes, np.cumsum(n_words), END), n_words + 1
        at = np.searchsorted(words, hashes).clip(max=max(0, len(words) - 1))
        known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
        log_sum = sums(np.where(known, logs[at] if len(words) else 0, 0), n_words)
        strings, lengths = byte_strings(batch["text"])
        parts = [_string_sums(strings[k:k + BLOCK], table, weights, whole) for k in range(0, len(strings), BLOCK)]
        owners = np.concatenate([own + k * BLOCK for k, (_, _, own) in enumerate(parts)])
        owners = np.searchsorted(np.cumsum(lengths), owners, side="right")
        order = np.argsort(owners, kind="stable")
        yield pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], batch["held_out"], pa.array(n_words),
             pa.array(sums(known.astype(np.int64), n_words)), pa.array(log_sum),
             list_array(hashes[~known].view(np.int64), sums((~known).astype(np.int64), n_words)),
             pa.array(sums(np.concatenate([p[0] for p in parts]), lengths)),
             list_array(np.concatenate([p[1] for p in parts])[order], np.bincount(owners, minlength=batch.num_rows))],
            ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_sum", "others", "score", "strings"])
        row += batch.num_rows


SCORED = ("row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_sum double, "
          "others array<long>, score double, strings array<long>")


def score_texts(documents: DataFrame, folder: str) -> DataFrame:
    """Score ``doc_id, held_out, text``, learning from the rows that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  An empty or NULL text is
    its end alone.  Words are told apart by 64-bit hashes.  ``folder`` is a new folder for counts and partial sums.
    """
    spark = documents.sparkSession
    map_batches(documents.where(~F.col("held_out")).select("text"), _gather, "kind byte, key long, n long") \
        .groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where("kind = 0").select("key", "n")
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _most_frequent(words, FREQUENT_WORDS)
    to_arrays = lambda frame: [c.to_numpy() for c in frame.toArrow().columns]
    keys, n = to_arrays(words.where(F.col("n") >= least))
    order = np.argsort(keys.view(np.uint64))
    strings = counts.where("kind = 1").select("key", "n")
    triples, n_triples = to_arrays(strings.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("key")).agg(F.sum("n")))
    table = ByteModel(triples, n_triples).table
    string_weights(strings, triples, table, f"{folder}/strings").write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    # A start is no byte to predict; it only stands for the context of the first.
    table[STARTS & 0xFFFFFF] = 0
    contexts, escapes = to_arrays(weights.where(F.col("key") < 4 << 48).select("key", "weight"))
    table[contexts & 0xFFFFFF] += escapes.astype(np.float32)
    weights = weights.where(F.col("key") >= 4 << 48)
    bar = _most_frequent(weights, FREQUENT_STRINGS)
    frequent = StringWeights(*to_arrays(weights.where(F.col("n") >= bar).select("key", F.col("weight").cast("float"))))
    shared = spark.sparkContext.broadcast((table, frequent, bar == 0, keys.view(np.uint64)[order], np.log10(n[order] + 0.5)))
    map_batches(documents.select("doc_id", "held_out", "text"), lambda batches: _score(batches, shared), SCORED) \
        .write.parquet(f"{folder}/scored")
    scored = spark.read.schema(SCORED).parquet(f"{folder}/scored")
    others = (scored.select("row", F.explode("others").alias("key")).join(words.where(F.col("n") < least), "key")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 0.5)).alias("more_log"), F.count("*").alias("more_known")))
    n_known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    base = (F.col("log_sum") + F.coalesce("more_log", F.lit(0.0)) + (F.col("n_tokens") - n_known) * F.log10(F.lit(0.5))
            - F.col("n_tokens") * F.log10(F.lit(n_all + 0.5 * (n_distinct + 1))))
    scored = scored.join(others, "row", "left")
    score = F.col("score")
    if bar:
        more = (spark.read.schema(SCORED).parquet(f"{folder}/scored").select("row", F.explode("strings").alias("key"))
                .join(weights.where(F.col("n") < bar), "key").groupBy("row").agg(F.sum("weight").alias("more_score")))
        scored, score = scored.join(more, "row", "left"), score + F.coalesce("more_score", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        base.alias("base_score"), score.alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of the ids is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 1).alias("held_out"), "text")
    return score_texts(documents, scratch_folder(spark, "language-model"))
