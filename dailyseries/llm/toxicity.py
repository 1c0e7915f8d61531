"""Toxicity by compression distance: does toxic text help to compress a passage?

Two zstandard dictionaries are trained on labelled texts.  The ordinary one
holds the words that texts without the label use most.  The toxic one holds the same and, before
them, the word parts that labelled texts share and others lack.  A window of a
document that becomes shorter with the toxic dictionary contains such parts, in
whatever word they occur.  The bytes saved per window, against a threshold
calibrated on the same labelled texts, give the score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_batches, portions

#: At most so many labelled texts of either kind are used for training.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 2_000, 4_000
#: Bytes by which consecutive windows advance, and how far they reach into the next.
STEP, OVERLAP = 64, 16
PART = 5
DICTIONARY_BYTES = 16_384
#: The score of a document right at the calibrated threshold.
AT_THRESHOLD = 0.7


def normal(text: str) -> bytes:
    """Lower case with single spaces; the compressor finds no match in the last bytes, so spaces follow the text."""
    return " ".join(["", *text.lower().split(), " " * 8]).encode()


def _parts(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = len(data) - PART + 1
    return np.unique(sum(data[k:n + k] << np.uint64(8 * k) for k in range(PART))) if n > 0 else data[:0]


def _shared_parts(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Parts of words that many toxic texts share and that are at least 200 times rarer in ordinary ones."""
    found, n_toxic = np.unique(np.concatenate([_parts(t) for t in toxic]), return_counts=True)
    others, n_others = np.unique(np.concatenate([np.zeros(1, np.uint64), *(_parts(t) for t in ordinary)]), return_counts=True)
    at = np.searchsorted(others, found).clip(max=len(others) - 1)
    n_ordinary = np.where(others[at] == found, n_others[at], 0)
    chosen = (n_toxic >= max(3, 0.004 * len(toxic))) & (n_toxic / len(toxic) > 200 * n_ordinary / max(1, len(ordinary)))
    parts = {int(x).to_bytes(PART, "little") for x in found[chosen]}
    return {p for p in parts if b" " not in p[1:]}


def _covered(word: bytes, parts: set[bytes]) -> list[bytes]:
    word = b" " + word
    inside = bytearray(len(word))
    for k in range(len(word) - PART + 1):
        if word[k:k + PART] in parts:
            inside[k:k + PART] = b"\1" * PART
    return [x for x in bytes(c if i else 0 for c, i in zip(word, inside, strict=True)).split(b"\0") if x]


@dataclass
class ToxicityModel:
    """The two dictionaries and the calibrated threshold in bytes saved per window."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 1.0

    def __post_init__(self) -> None:
        self._with, self._without = self._compressor(self.toxic + self.ordinary), self._compressor(self.ordinary)

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.toxic, self.ordinary, self.threshold)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content.rjust(16, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters(
                window_log=17, chain_log=14, hash_log=15, search_log=3, min_match=PART, target_length=32,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False))

    def saved(self, text: str) -> float:
        """Bytes that the toxic dictionary saves per window; single bytes are noise."""
        if not self.toxic:
            return 0.0
        data, own, other = normal(text), self._with.compress, self._without.compress
        starts = range(0, len(data), STEP)
        gains = (len(other(w)) - len(own(w)) for k in starts if (w := data[k:k + STEP + OVERLAP]))
        return sum(g for g in gains if g > 1) / len(starts)

    def score(self, text: str) -> float:
        odds = (self.saved(text) / self.threshold) ** 2 * AT_THRESHOLD / (1 - AT_THRESHOLD)
        return odds / (1 + odds)

    @staticmethod
    def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
        """Train on labelled texts; without toxic ones every score is 0."""
        if not toxic:
            return ToxicityModel(b"", b"")
        toxic_bytes, ordinary_bytes = [normal(t) for t in toxic], [normal(t) for t in ordinary]
        parts = _shared_parts(toxic_bytes, ordinary_bytes)
        shared = Counter(p for t in toxic_bytes for w in set(t.split()) for p in _covered(w, parts))
        common = Counter(w for t in ordinary_bytes for w in t.split())
        join = lambda counted: b"\0".join([w for w, n in counted.most_common(5000) if n > 2][::-1])[-DICTIONARY_BYTES:]
        model = ToxicityModel(join(shared), join(common))
        gains = np.array([model.saved(t) for t in [*toxic, *ordinary]])
        label = np.arange(len(gains)) < len(toxic)
        levels = np.unique(gains[gains > 0])
        levels = levels[::max(1, len(levels) // 500)]
        if len(levels):
            f1 = [2 * (label & (gains >= x)).sum() / ((gains >= x).sum() + label.sum()) for x in levels]
            model.threshold = float(levels[int(np.argmax(f1))])
        return model


def train_from(documents: DataFrame, labels: DataFrame, toxic: int = TOXIC_SAMPLE, ordinary: int = ORDINARY_SAMPLE) -> ToxicityModel:
    """Train on at most so many labelled documents of either kind, chosen by the hash of their id."""
    texts = {}
    for value, bound in ((1, toxic), (0, ordinary)):
        chosen = labels.where(F.col("toxic") == value).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
        rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").collect()
        texts[value] = [r.text or "" for r in rows]
    return ToxicityModel.train(texts[1], texts[0])


def _scores(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        held_out = [zlib.crc32(str(i.as_py()).encode()) % 3 == 1 for i in batch["doc_id"]]
        scores = [model.score(t.as_py() or "") for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(held_out), pa.array(scores, pa.float64()),
             pa.array([int(s >= AT_THRESHOLD) for s in scores], pa.int32())], ["doc_id", "held_out", "score", "predicted"])


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    training = labels.where(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 != 1)
    model = spark.sparkContext.broadcast(train_from(documents, training))
    return map_batches(documents, lambda batches: _scores(batches, model.value),
                       "doc_id long, held_out boolean, score double, predicted int")
