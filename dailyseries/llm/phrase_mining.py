"""Collocations per language: phrases whose words meet far more often than their parts would by chance.

Frequent phrases are found by Toivonen's method.  A sample of the texts proposes phrases.  One pass over all texts
then counts exactly the proposed phrases and their negative border, which are the phrases that were not proposed
although both their parts without the last and without the first word were.  Where a phrase of the
border turns out to be frequent, longer phrases around it may have been missed.  A second pass counts those whose two
parts are each known to be frequent or counted in the same pass, which leaves none out.  The sample decides only how
much that pass counts, never the result.

Workers test proposals in a table of bits of fixed size.  A false hit in it makes a worker count a phrase
that it could have skipped, so a corpus too large for the table costs time but no result.
Phrases are told apart by 64-bit hashes; only frequent ones are written out as text.  A tenth of the texts
describes nearly all of them, as each occurs often; all texts are searched only for the rest.  Of every phrase a few
random occurrences are written out, however often it occurs and however many tasks meet it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import list_array, map_batches, portions, scratch_folder, small_batches
from .word_hashes import hash_places, mix, text_bytes, word_places

MOST_WORDS = 5
#: Share of the texts that proposes phrases, and how far below its expected count a phrase is still proposed.
SAMPLED, LENIENCE = 0.05, 0.4
#: The table of proposals has 2 ** TABLE_BITS bits (4 MB).
TABLE_BITS = 25
#: Bytes of text that are hashed together.
PORTION = 1 << 22
#: The same where frequent phrases are written out, which takes more memory per byte.
DESCRIBED_PORTION = 1 << 20
#: Share of the texts in which frequent phrases are looked up first.
DESCRIBING = 0.1
#: How many occurrences of a phrase are written out at least, on average: in that share, in all texts for those still missing,
#: and again for what chance has left out.
PICKED = (3, 16, float("inf"))
#: The table of how often phrases occur has 2 ** MAGNITUDE_BITS bytes (4 MB).
MAGNITUDE_BITS = 22
#: Phrases that a task remembers to have written out; beyond that it may write some again.
REMEMBERED = 1_000_000

_SPACE, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[list(b" \t")] = True
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True


class Proposals:
    """A set of phrases by their hashes, held as a table of bits that may also hold others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def of(phrases: DataFrame) -> Proposals:
        """The set of the column ``phrase``; at most one row per 64 bits of the table reaches the driver."""
        place = F.shiftrightunsigned("phrase", 64 - TABLE_BITS)
        rows = (phrases.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(phrase, {64 - TABLE_BITS}) & 63))").alias("bit"))
                .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
        bits = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return Proposals(bits)

    def hold(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> np.uint64(64 - TABLE_BITS)
        return self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


class Phrases:
    """Hashes of all phrases in a batch of texts: ``hashes[k][i]`` is that of the k words from word i on.

    ``whole[k][i]`` tells whether these words lie in one piece of text.  The hash for k = 0 stands for the language.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch["text"])
        self.starts, self.ends = word_places(self.data, offsets, _SPACE | _BREAK)
        text = np.searchsorted(offsets, self.starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts) + text
        words = hash_places(self.data, self.starts, self.ends)
        self.hashes = [batch["language"].to_numpy().view(np.uint64)[text]]
        self.whole = [np.ones(len(words), bool)]
        for k in range(1, MOST_WORDS + 1):
            n = max(0, len(words) - k + 1)
            self.hashes.append(mix(self.hashes[-1][:n] * np.uint64(0x9E3779B97F4A7C15) + words[k - 1:]))
            self.whole.append(self.whole[-1][:n] & (piece[:n] == piece[k - 1:]))

    def admitted(self, k: int, proposals: Proposals) -> np.ndarray:
        """Where phrases of k words stand whose parts without the last and without the first word are proposed."""
        held = proposals.hold(self.hashes[k - 1])
        n = len(self.hashes[k])
        return held[:n] & held[1:n + 1]

    def text(self, i: int, k: int) -> str:
        words = (self.data[a:b].tobytes() for a, b in zip(self.starts[i:i + k], self.ends[i:i + k], strict=True))
        return b" ".join(words).lower().decode()


def _count(batches: Iterable[pa.RecordBatch], shared: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases; with proposals of those that they admit; and with frequent phrases too, of what was missed."""
    proposed, frequent = shared.value if shared else (None, None)
    for batch in portions(batches, "text", PORTION):
        phrases = Phrases(batch)
        for k, (hashes, whole) in enumerate(zip(phrases.hashes, phrases.whole, strict=True)):
            if frequent:
                if k > 1:
                    known = frequent.hold(phrases.hashes[k - 1]) | missed
                    whole = whole & known[:len(whole)] & known[1:len(whole) + 1] & ~phrases.admitted(k, proposed)
                else:
                    whole = np.zeros(len(whole), bool)
                missed = whole
            elif k > 1 and proposed:
                whole = whole & phrases.admitted(k, proposed)
            found, n = np.unique(hashes[whole], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k, np.int8)), pa.array(found.view(np.int64)), pa.array(n)],
                                             ["words", "phrase", "n"])


def _magnitudes(phrases: DataFrame) -> np.ndarray:
    """By the first bits of their hashes, the binary logarithm of how often phrases occur; of several the least."""
    rows = (phrases.groupBy(F.shiftrightunsigned("phrase", 64 - MAGNITUDE_BITS).alias("at"))
            .agg(F.floor(F.log2(F.min("a"))).alias("magnitude")).toArrow())
    table = np.zeros(1 << MAGNITUDE_BITS, np.uint8)
    table[rows["at"].to_numpy()] = rows["magnitude"].to_numpy()
    return table


def _describe(batches: Iterable[pa.RecordBatch], shared: Broadcast, picked: float) -> Iterator[pa.RecordBatch]:
    """The text and the parts of frequent phrases of two and more words, for about ``picked`` occurrences of each in all texts."""
    (frequent, magnitudes), seen = shared.value, np.zeros(0, np.uint64)
    random = np.random.default_rng(TaskContext.get().partitionId())
    for batch in portions(batches, "text", DESCRIBED_PORTION):
        phrases = Phrases(batch)
        for k in range(2, MOST_WORDS + 1):
            places = np.flatnonzero(phrases.whole[k] & frequent.hold(phrases.hashes[k]))
            often = np.exp2(magnitudes[phrases.hashes[k][places] >> np.uint64(64 - MAGNITUDE_BITS)].astype(float))
            places = places[random.random(len(places)) * often < picked]
            found, first = np.unique(phrases.hashes[k][places], return_index=True)
            new = ~np.isin(found, seen)
            found, places = found[new], places[first[new]]
            parts = lambda of: list_array(np.stack([of(j) for j in range(1, k)], axis=1).reshape(-1).view(np.int64), np.full(len(places), k - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(phrases.hashes[0][places].view(np.int64)),
                 pa.array([phrases.text(i, k) for i in places.tolist()], pa.string()),
                 parts(lambda j: phrases.hashes[j][places]), parts(lambda j: phrases.hashes[k - j][places + j])],
                ["phrase", "language", "text", "heads", "tails"])
            seen = np.union1d(seen, found) if len(seen) < REMEMBERED else found


COUNTED = "words byte, phrase long, n long"
DESCRIBED = "phrase long, language long, text string, heads array<long>, tails array<long>"


def count_phrases(texts: DataFrame, least: int, folder: str) -> DataFrame:
    """Exact counts ``words, phrase, n`` of all phrases in ``language, text`` that occur ``least`` times."""
    spark = texts.sparkSession

    def counted(frame: DataFrame, shared: Broadcast | None) -> DataFrame:
        return map_batches(frame, lambda batches: _count(batches, shared), COUNTED).groupBy("words", "phrase").agg(F.sum("n").alias("n"))

    sample = counted(texts.sample(SAMPLED, seed=1), None).where(F.col("n") >= max(2, least * SAMPLED * LENIENCE))
    proposed, frequent = Proposals.of(sample), None
    for step in range(2):
        shared = spark.sparkContext.broadcast((proposed, frequent))
        counted(texts, shared).where(F.col("n") >= least).write.parquet(f"{folder}/counts/pass={step}")
        shared.destroy()
        counts = spark.read.schema(f"{COUNTED}, pass int").parquet(f"{folder}/counts").drop("pass")
        frequent = frequent or Proposals.of(counts.where(F.col("words").between(1, MOST_WORDS - 1)))
        if not (frequent.bits & ~proposed.bits).any():
            break
    return counts


def describe_phrases(texts: DataFrame, frequent: DataFrame, folder: str) -> DataFrame:
    """One row with text, parts and count ``a`` for each of the ``frequent`` phrases of two and more words."""
    spark, path = texts.sparkSession, f"{folder}/phrases"
    wanted = frequent.where("words > 1").select("phrase", F.col("n").alias("a"))
    found = spark.createDataFrame([], f"{DESCRIBED}, a long")
    for step, (share, occurrences) in enumerate(zip((DESCRIBING, 1, 1), PICKED, strict=True)):
        sought = Proposals.of(wanted)
        if not sought.bits.any():
            break
        searched = texts.sample(share, seed=2) if share < 1 else texts
        shared = spark.sparkContext.broadcast((sought, _magnitudes(wanted)))
        map_batches(searched, lambda batches, shared=shared, picked=occurrences / share: _describe(batches, shared, picked), DESCRIBED).distinct() \
            .join(wanted, "phrase").dropDuplicates(["phrase"]).write.parquet(f"{path}/step={step}")
        shared.destroy()
        described = spark.read.schema(f"{DESCRIBED}, a long").parquet(f"{path}/step={step}")
        found, wanted = found.unionByName(described), wanted.join(described.select("phrase"), "phrase", "left_anti")
    return found


def collocations(documents: DataFrame, folder: str, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words per language, by how much more often they occur than by chance.

    ``documents`` has ``lang`` (NULL counts as ``und``) and ``text`` (NULL and empty texts have no words); repeated rows
    count each time.  Phrases occur ``least`` times, overlaps included, and do not cross punctuation or line ends.  Returns ``lang,
    rank, phrase, a, l, r, n, score``: the counts of the phrase, of its two parts where it is cut with the lowest score,
    and of all words of the language, with ``score = floor(1000 * a * n / (l * r))``.  A phrase that occurs only
    inside one longer phrase is left out.  ``folder`` is a new folder for counts.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    with small_batches(documents.sparkSession):
        counts = count_phrases(texts.drop("lang"), least, folder)
        phrases = describe_phrases(texts.drop("lang"), counts, folder)
    named = lambda phrase, n: counts.select(F.col("phrase").alias(phrase), F.col("n").alias(n))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = (phrases.select("phrase", "language", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "parts"))
            .select("phrase", "language", "a", "cut", "parts.*").join(named("heads", "l"), "heads").join(named("tails", "r"), "tails")
            .join(named("language", "n"), "language").withColumn("above", exact("a") * exact("n") * 1000).withColumn("below", exact("l") * exact("r"))
            .groupBy("phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r", "n")).alias("best")))
    # A phrase occurs no more often than its parts, so one that always stands inside a longer phrase also does so with one more word.
    longer = (phrases.where(F.size("heads") > 1).select(F.explode(F.array(F.element_at("heads", -1), F.col("tails")[0])).alias("phrase"), "a")
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    languages = texts.select("lang", "language").distinct()
    found = (phrases.join(longer, "phrase", "left").where("longer IS NULL OR longer < a").join(cuts, "phrase").join(languages, "language")
             .select("lang", F.col("text").alias("phrase"), "a", "best.l", "best.r", "best.n", "best.score"))
    return _first(_first(found, top, "lang", F.crc32("phrase") % 64), top, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _first(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language among all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_folder(spark, "phrases"))
