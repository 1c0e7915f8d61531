"""Byte-level BPE encoding and decoding over padded numpy matrices.

A text is cut into pieces by the vocabulary's split pattern.  Pieces that a
worker has not met before are encoded together: pieces of like length form one
matrix of token ids, and in every round each row merges its leftmost pair of
minimum rank, found through a hash table of pairs, and closes the gap.  Rows
without a pair left to merge leave the matrix.  Texts never leave their row, so
the job needs no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from .batches import Ragged, list_array, map_batches, portions, split_words, sums_by_text

#: Split pattern of the rank file's vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int64(1) << 40
#: Longer pieces (runs of one symbol, texts without white space) are merged with a heap instead of a matrix.
MATRIX_BYTES = 128
#: Pieces, and words with what clings to them, that a worker remembers; beyond that it starts anew.
REMEMBERED = 200_000


class PairRanks:
    """Hash table from a pair of token ids to the rank of the merged token, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self._bits = max(4, int(len(rank) * 8).bit_length())
        keys = (left.astype(np.int64) << 32) | right
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int64)
        self._probes = 0
        slots, pending = self._slot(keys), np.arange(len(keys))
        while len(pending):
            at, first = np.unique(slots[pending], return_index=True)
            free = self._keys[at] < 0
            placed = pending[first[free]]
            self._keys[at[free]], self._ranks[at[free]] = keys[placed], rank[placed]
            pending = np.setdiff1d(pending, placed, assume_unique=True)
            slots[pending] = (slots[pending] + 1) & ((1 << self._bits) - 1)
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NO_RANK`` where a pair does not merge or an id is negative."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), (left << 32) | right)
        slots = self._slot(keys)
        found = np.full(keys.shape, NO_RANK, np.int64)
        for _ in range(self._probes):
            np.copyto(found, self._ranks[slots], where=self._keys[slots] == keys)
            slots = (slots + 1) & ((1 << self._bits) - 1)
        return found


class BytePairCoder:
    """Encodes texts to token ids by a vocabulary's ranks, and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = Ragged(tokens)
        self.size = len(tokens)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._pairs = {(a, b): rank for token, rank in ranks.items() for k in range(1, len(token))
                       if (a := ranks.get(token[:k])) is not None and (b := ranks.get(token[k:])) is not None}
        table = np.array([(a, b, r) for (a, b), r in self._pairs.items()], np.int64).reshape(-1, 3)
        self._table = PairRanks(*table.T)
        self._split = regex.compile(PATTERN)
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=2)
    def from_file(path: str) -> BytePairCoder:
        with open(path, "rb") as lines:
            return BytePairCoder({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and how many each text has."""
        # A single space always starts a piece, so a text without two spaces in a row falls into words that
        # are encoded apart from each other. In the other texts white space forms longer pieces.
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, "  ").to_numpy(zero_copy_only=False)
        numbers, counts, words = split_words(pc.if_else(pa.array(whole), "", texts))
        starts = np.cumsum(counts) - counts
        first, again = np.unique(numbers[starts], return_inverse=True)
        numbers[starts] = len(words) + again
        numbers[starts[whole]] = len(words) + len(first) + np.arange(whole.sum())
        if len(self._words) > REMEMBERED:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        others = [*(words[k] for k in first), *texts.filter(pa.array(whole)).to_pylist()]
        encoded = self._encode_parts([*others, *(" " + w for w in new)])
        self._words.update(zip(new, encoded[len(others):], strict=True))
        table = Ragged([*map(self._words.__getitem__, words), *encoded[:len(others)]], np.int32)
        return table.join(numbers), sums_by_text(table.lengths[numbers], counts)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.join(ids).tobytes()

    def forget(self) -> None:
        """Free the memory for words that were met before."""
        self._words, self._pieces = {}, {}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        pieces = [self._split.findall(part) for part in parts]
        if len(self._pieces) > REMEMBERED:
            self._pieces.clear()
        new = list(set().union(*pieces) - self._pieces.keys())
        self._pieces.update(zip(new, self._encode_pieces([p.encode() for p in new]), strict=True))
        return [b"".join(map(self._pieces.__getitem__, p)) for p in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = np.int32(whole).tobytes()
            elif len(piece) > MATRIX_BYTES:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 1) // 2 * 2, []).append(i)
        for width, members in buckets.items():
            for k in range(0, len(members), 20_000):
                part = members[k:k + 20_000]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], width), strict=True):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """One row per piece, padded with -1; all rows merge one pair per round."""
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        lengths = np.array([len(p) for p in pieces])
        rows = np.where(np.arange(width) < lengths[:, None], self._byte_ids[raw], -1)
        ranks = np.pad(self._table.find(rows[:, :-1], rows[:, 1:]), ((0, 0), (0, 1)), constant_values=NO_RANK)
        numbers, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            best = ranks[each, at]
            done = best == NO_RANK
            if done.any():
                ids, size = rows[done].astype(np.int32), rows.shape[1] * 4
                data, ends = ids.tobytes(), (ids >= 0).sum(axis=1) * 4
                for k, (i, end) in enumerate(zip(numbers[done].tolist(), ends.tolist(), strict=True)):
                    out[i] = data[k * size:k * size + end]
                rows, ranks, at, best, numbers = (x[~done] for x in (rows, ranks, at, best, numbers))
                each = np.arange(len(rows))
            if len(rows):
                rows[each, at] = best
                stay = np.arange(rows.shape[1]) != at[:, None] + 1
                rows, ranks = rows[stay].reshape(len(rows), -1), ranks[stay].reshape(len(rows), -1)
                # Only the pairs that the merged token forms with its neighbours are new.
                after, before = np.minimum(at + 1, rows.shape[1] - 1), np.maximum(at - 1, 0)
                ranks[each, at] = np.where(after > at, self._table.find(best, rows[each, after]), NO_RANK)
                ranks[each, before] = np.where(
                    before < at, self._table.find(rows[each, before], best), ranks[each, before])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: the heap holds every mergeable pair by rank, then place."""
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self._pairs.get((ids[i], ids[after[i]])) if i >= 0 and after[i] < len(ids) else None
        heap = [(r, i) for i in range(len(ids)) if (r := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or pair(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if (r := pair(k)) is not None:
                    heapq.heappush(heap, (r, k))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()


def encode_batches(batches: Iterable[pa.RecordBatch], ranks_path: str, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Each batch with its text column replaced by the list column ``token_ids``."""
    coder = BytePairCoder.from_file(ranks_path)
    for batch in portions(batches, text):
        kept = [n for n in batch.schema.names if n not in (text, "token_ids")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in kept), list_array(*coder.encode(batch[text]))], [*kept, "token_ids"])


def encode(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids`` in place of the text; a NULL text has no ids.

    A column that is already named ``token_ids`` is replaced.
    """
    kept = documents.drop("token_ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text)
    return map_batches(kept, lambda batches: encode_batches(batches, ranks_path, text),
                       ", ".join(x for x in (schema, "token_ids array<int>") if x))


def _digests(batches: Iterable[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    coder = BytePairCoder.from_file(ranks_path)
    decimal = Ragged([b"%d " % i for i in range(coder.size)])
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for batch in encode_batches(batches, ranks_path):
        rows = []
        for ids in batch["token_ids"]:
            own = ids.values.to_numpy()
            rows.append((len(own), digest(decimal.join(own)[:-1].tobytes()), digest(coder.decode(own))))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of ids and digests of its ids and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return map_batches(documents, lambda batches: _digests(batches, path),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
