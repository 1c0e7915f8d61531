"""Helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..store import new_workspace


Batches = Iterable[pa.RecordBatch]


def map_batches(frame: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``frame.mapInArrow`` with this package importable in the workers.

    Workers look for the package where this process found it.  Where executors cannot see that
    folder, ship the package with the job (``--py-files``).
    """
    environment = frame.sparkSession.sparkContext.environment
    home, known = str(Path(__file__).resolve().parents[2]), environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(x for x in (home, known) if x)
    return frame.mapInArrow(function, schema)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """What runs meanwhile reads and passes on at most so many rows at a time, which bounds the memory for long texts and lists."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in before.items():
        spark.conf.set(name, min(rows, int(value)) if int(value) > 0 else rows)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def portions(batches: Batches, text: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or list entries; a longer text forms its own batch."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[text].type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            held = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, held + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The parts of all texts between single spaces: their numbers, how many each text has, and the distinct parts."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    numbered = parts.flatten().dictionary_encode()
    return (numbered.indices.to_numpy().astype(np.int64), pc.list_value_length(parts).to_numpy().astype(np.int64),
            numbered.dictionary.to_pylist())


class Ragged:
    """Arrays of unequal length by number, joined for many numbers at once."""

    def __init__(self, arrays: list[bytes], dtype: type = np.uint8):
        self.lengths = np.array([len(a) for a in arrays], np.int64) // np.dtype(dtype).itemsize
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._values = np.frombuffer(b"".join(arrays), dtype)

    @staticmethod
    def of(values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """The arrays that lie one after another in ``values``."""
        ragged = Ragged([], values.dtype)
        ragged.lengths, ragged._starts, ragged._values = lengths, np.cumsum(lengths) - lengths, values
        return ragged

    def join(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        shift = self._starts[numbers] - (np.cumsum(lengths) - lengths)
        return self._values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def sums_by_text(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the next ``counts[i]`` numbers for every text i."""
    ends = np.concatenate([[0], np.cumsum(numbers)])
    stops = np.cumsum(counts)
    return ends[stops] - ends[stops - counts]


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """One list per entry of ``lengths``, cut from ``values`` in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder for tables of one run, under the folder that all executors share."""
    return new_workspace(spark, label)
