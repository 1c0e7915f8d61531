"""Benchmark decontamination: find passages of test items in documents with one Aho-Corasick automaton.

Items and documents are normalised alike: A-Z in lower case, and every other
ASCII character but letters and digits separates words.  Each distinct item
word becomes one symbol, so the automaton runs over words: it holds every
window of ``WINDOW`` consecutive item words (shorter items as a whole) and reads
each document once.  Places found are mapped back to the original text.

The automaton is sent to every worker, so its size is bounded: items beyond
``BLOCK_BYTES`` of text are spread over several automatons that pass over the
documents one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import map_batches, portions

WINDOW = 10
BLOCK_BYTES = 4 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower case for A-Z, a space for what is no word character; bytes of other scripts stay.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(NORMAL).split()


class PassageFinder:
    """The automaton over the windows of a list of ``(item id, text)``."""

    def __init__(self, items: list[tuple[str, str]]):
        self._symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            key = "".join(map(self._symbol, words_of(text or "")))
            for k in range(max(1, len(key) - WINDOW + 1) if key else 0):
                owners.setdefault(key[k:k + WINDOW], set()).add(item)
        self._automaton = ahocorasick.Automaton() if owners else None
        for window, found in owners.items():
            self._automaton.add_word(window, (len(window), found))
        if owners:
            self._automaton.make_automaton()

    def _symbol(self, word: bytes) -> str:
        number = len(self._symbols) + 1
        return self._symbols.setdefault(word, chr(number if number < 0xD800 else number + 0x800))

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the merged ranges of hit words and the items found."""
        words = words_of(text)
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if self._automaton is not None:
            symbols = "".join([self._symbols.get(w, "\0") for w in words])
            for last, (length, owners) in self._automaton.iter(symbols):
                ranges.append((last + 1 - length, last + 1))
                items |= owners
        return len(words), merged(ranges), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that neither touch nor overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(batches: Iterable[pa.RecordBatch], finder: PassageFinder, text: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, text):
        before = batch["found"].to_pylist() if "found" in batch.schema.names else [None] * batch.num_rows
        found = []
        for value, old in zip(batch[text], before, strict=True):
            body = value.as_py() or ""
            n_words, ranges, items = finder.find(body)
            hits = []
            if ranges:
                places = [m.span() for m in WORD.finditer(body)]
                hits = [(places[a][0], places[b - 1][1]) for a, b in ranges]
            n_hit = sum(b - a for a, b in ranges)
            if old and old["hits"]:  # places that an earlier automaton found
                hits = merged([*hits, *((x["start"], x["end"]) for x in old["hits"])])
                items = items | set(old["items"])
                n_hit = sum(len(WORD.findall(body, a, b)) for a, b in hits)
            found.append({"n_words": n_words, "n_hit": n_hit, "items": sorted(items),
                          "hits": [{"start": a, "end": b} for a, b in hits]})
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, schema.field("found").type) if n == "found" else batch[n] for n in schema.names], schema.names)


def find_passages(documents: DataFrame, items: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``documents`` and a struct ``found`` for each.

    ``found`` has the number of words, of hit words, their places in the original text (code points, end
    exclusive) and the ids of the items that occur, in string order.  ``items`` holds ``item_id, text``; items
    without words, or a table without items, match nothing.  A NULL text has no words.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    frame = documents.select(*dict.fromkeys([*keep, text]))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        finder = frame.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        columns = list(keep) if block == blocks - 1 else list(dict.fromkeys([*keep, text]))
        schema = T.StructType([*(frame.schema[c] for c in columns), T.StructField("found", FOUND)])
        arrow = to_arrow_schema(schema)
        frame = map_batches(
            frame, lambda batches, b=finder, a=arrow: _scan(batches, PassageFinder(b.value), text, a), schema)
    return frame


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many of its words lie in passages of benchmark items, and which items."""
    found = find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
