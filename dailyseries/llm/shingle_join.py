"""Near-duplicate documents by the Jaccard similarity of their word shingles, found by T-occurrence search.

Two sets of similarity ``percent`` share at least T shingles, with T known from their
sizes.  As in DivideSkip, shingles are divided by the length of their inverted lists.  Every
set looks up only its rarest shingles, whose lists are short, and the occurrences of other sets in
these lists are merged and counted.  Sets that occur often enough to reach T are kept, and
the rest of their shingles, whose lists are long, are probed by binary search.

Large groups never meet as pairs: equal sets form one class before the search, and
sets that the first rounds link to leaders of their lists are not compared with each other again.
All links between sets of different groups are searched for, so components are exact.

A sketch of every set holds, for each part of the hash space, whether an odd number of shingles falls into it.  Two
sets differ in at least as many shingles as their sketches differ in bits, so the search drops pairs that
differ in too many, before they become rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import list_array, map_batches, portions, scratch_folder
from .components import components
from .word_hashes import mix, word_hashes

#: At most so many frequent shingles are ordered by their frequency; the others count as equally rare.
FREQUENT_SHINGLES = 500_000
GATHERED_SHINGLES = 2_000_000
PORTION = 1 << 22
#: Rounds that compare classes with leaders before the rest is compared with each other.
LEADER_ROUNDS = 2
FILTER_BITS = 1 << 26
#: Numbers of 64 bits in the sketch of a set.
SKETCH_LENGTH = 8
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    words, counts = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles += words[k:n + k] * _FACTORS[k]
    shingles, end = mix(shingles), 0
    for count in counts.tolist():
        start, end = end, end + count
        if count >= width:
            yield np.unique(shingles[start:end - width + 1])
        else:
            yield mix(np.array([(words[start:end] * _FACTORS[:count]).sum() + np.uint64(count)], np.uint64))[:count]


def class_key(shingles: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal keys."""
    return int((mix(shingles + np.uint64(len(shingles)))).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash space one bit: whether an odd number of the shingles falls into it."""
    parts = (shingles % np.uint64(64 * SKETCH_LENGTH)).astype(np.int64)
    return np.packbits((np.bincount(parts, minlength=64 * SKETCH_LENGTH) & 1).astype(bool)).view(np.int64)


def _repeated(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several sets of a task hold, with how many do."""
    def counted(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(list(held.values())), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))],
                                          ["shingle", "n"])

    held, size = {}, 0
    for batch in portions(batches, "text", PORTION):
        for shingles in shingle_sets(batch["text"], width):
            size += len(shingles)
            held[class_key(shingles)] = shingles
        if size > GATHERED_SHINGLES:
            yield counted(held)
            held, size = {}, 0
    if held:
        yield counted(held)


def _rarest(batches: Iterable[pa.RecordBatch], width: int, percent: int, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per text its class, the size of its set and the shingles to look up: enough that similar sets share one."""
    known, ranks = frequent.value
    listed: set[int] = set()
    for batch in portions(batches, "text", PORTION):
        keys, sizes, chosen, sketches = [], [], [], []
        for shingles in shingle_sets(batch["text"], width):
            n, key = len(shingles), class_key(shingles)
            keys.append(key)
            sizes.append(n)
            sketches.append(sketch(shingles))
            if n == 0 or key in listed:  # an equal set of this task looks them up already
                chosen.append(shingles[:0])
                continue
            listed.add(key)
            if len(known):
                at = np.searchsorted(known, shingles).clip(max=len(known) - 1)
                rank = np.where(known[at] == shingles, ranks[at], 0)
                if rank.any():
                    shingles = shingles[np.argsort(rank, kind="stable")]
            chosen.append(shingles[:n - (percent * n + 99) // 100 + 1])
        if len(listed) > 1_000_000:
            listed.clear()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
             list_array(np.concatenate(sketches), np.full(len(keys), SKETCH_LENGTH)),
             list_array(np.concatenate(chosen).view(np.int64), np.array([len(x) for x in chosen]))],
            ["doc_id", "key", "n", "sketch", "rarest"])


def _sets(batches: Iterable[pa.RecordBatch], width: int, chosen: Broadcast) -> Iterator[pa.RecordBatch]:
    """Class and whole set of the texts whose bit is set; a task passes each class on once."""
    passed: set[int] = set()
    for batch in portions(batches, "text", PORTION):
        bits = batch["bit"].to_numpy()
        batch = batch.filter(pa.array((chosen.value[bits // 64] >> (bits % 64)) & 1 == 1))
        sets = {class_key(s): s.tobytes() for s in shingle_sets(batch["text"], width)}
        new = sets.keys() - passed
        passed |= new
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(new), pa.int64()), pa.array([sets[k] for k in new], pa.binary())], ["key", "shingles"])


def _probe(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar: the shorter set is searched for in the longer one."""
    for batch in batches:
        linked = []
        for one, two in zip(batch["one"], batch["two"], strict=True):
            short, long = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two)), key=len)
            at = np.searchsorted(long, short).clip(max=len(long) - 1)
            shared = int((long[at] == short).sum())
            linked.append(100 * shared >= percent * (len(short) + len(long) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _frequent(documents: DataFrame, width: int) -> Broadcast:
    """The most frequent shingles and their order by frequency, as sorted arrays of bounded length."""
    counts = (map_batches(documents.select("text"), lambda batches: _repeated(batches, width), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 8").checkpoint())
    by_count = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, held = 10_001, 0
    for n, size in by_count:
        held += size
        if held > FREQUENT_SHINGLES:
            break
        least = n
    found, n = (c.to_numpy() for c in counts.where(F.col("n") >= least).select("shingle", "n").toArrow().columns)
    order = np.argsort(found.view(np.uint64))
    ranks = np.empty(len(found), np.int64)
    ranks[np.lexsort((found, n))] = np.arange(1, len(found) + 1)
    return documents.sparkSession.sparkContext.broadcast((found.view(np.uint64)[order], ranks[order]))


def similar_groups(documents: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    Documents are linked when their shingle sets have a Jaccard similarity of ``percent`` hundredths or more;
    ``component_id`` is the least id reachable by links.  Texts without words are linked with nothing.
    Shingles are told apart by 64-bit hashes.  ``folder`` is a new folder for intermediate tables.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    frequent = _frequent(documents, width)
    map_batches(documents, lambda batches: _rarest(batches, width, percent, frequent),
                "doc_id long, key long, n long, sketch array<long>, rarest array<long>").write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    classes = rarest.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
                                                         F.first("sketch").alias("sketch"))

    # Short lists that hold several classes, each with its leader.
    occurrences = rarest.select("key", F.explode("rarest").alias("shingle")).repartition("shingle")  # shuffled once for both uses
    leaders = occurrences.groupBy("shingle").agg(F.min("key").alias("leader"), F.max("key").alias("last")) \
        .where("leader <> last").select("shingle", "leader")
    occurrences.join(leaders, "shingle").distinct().write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    # The larger the share of a set that lies in such lists, the more sets are like it.
    central = lists.groupBy("key").agg(F.count("*").alias("listed"))
    members = classes.join(central, "key").select("key", "n", "sketch", F.floor(100 * F.col("listed") / F.col("n")).alias("central"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    labelled = members.withColumn("label", F.col("key"))
    links = spark.createDataFrame([], "a long, b long")
    for number in range(LEADER_ROUNDS):
        # Every class against the likest of the leaders that it meets, other ones each round.
        own = lists.select("shingle", "key").join(labelled.drop("sketch"), "key")
        leading = own.groupBy("shingle").agg(F.max_by(
            F.struct("key", "n", "label"), F.struct("central", F.xxhash64("key", F.lit(number)))).alias("leader"))
        sketches = members.select("key", "sketch")
        met = (own.join(leading, "shingle").where("label <> leader.label").where(_comparable(F.col("n"), F.col("leader.n"), percent))
               .groupBy("key", "n", "leader").agg(F.count("*").alias("met"))
               .where(F.col("met") >= _needed(F.col("n"), F.col("leader.n"), percent))
               .select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("leader.key").alias("b"), F.col("leader.n").alias("n_b"))
               .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
               .where(_differing() <= _may_differ(F.col("n_a"), F.col("n_b"), percent))
               .groupBy("a").agg(F.min_by("b", F.struct(_differing(), "b")).alias("b")))
        links = links.unionByName(_linked(documents, classes, met, width, percent, f"{folder}/leaders-{number}"))
        labelled = members.join(components(links).toDF("key", "component"), "key", "left").select(
            *members.columns, F.coalesce("component", "key").alias("label")).checkpoint()

    # What is left to compare are classes with different labels: per list those outside its largest group with all.
    grouped = lists.select("shingle", "key").join(labelled.select("key", "label"), "key")
    sizes = grouped.groupBy("shingle", "label").count()
    largest = sizes.groupBy("shingle").agg(F.max_by("label", F.struct("count", "label")).alias("largest"),
                                           F.count("*").alias("groups")).where("groups > 1").drop("groups")
    mixed = (grouped.join(largest, "shingle").withColumn("outside", F.col("label") != F.col("largest"))
             .join(members.select("key", "n", "sketch"), "key"))
    side = lambda name: mixed.select(
        "shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("key", "n", "sketch", "label", "outside")))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    rest = (side("a").where("outside_a").join(side("b"), "shingle")
            .where((F.col("label_a") != F.col("label_b")) & (~F.col("outside_b") | (F.col("key_a") < F.col("key_b")))
                   & _comparable(n_a, n_b, percent)
                   & (_differing() <= _may_differ(n_a, n_b, percent)))
            .groupBy(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b"))
            .agg(F.count("*").alias("met"), F.max(_needed(n_a, n_b, percent)).alias("needed"))
            .where("met >= needed").select("a", "b"))
    links = links.unionByName(_linked(documents, classes, rest, width, percent, f"{folder}/rest"))

    names = classes.select("key", F.col("doc_id").alias("least"))
    ends = links.join(names.toDF("a", "doc_a"), "a").join(names.toDF("b", "doc_b"), "b")
    groups = components(ends.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    named = names.join(groups.withColumnRenamed("node", "least"), "least", "left").select(
        "key", F.coalesce("component", "least").alias("component_id"))
    return rarest.select("doc_id", "key", "n").join(named, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _comparable(n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _needed(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many looked-up shingles two similar sets of these sizes share at least."""
    not_looked_up = lambda n: F.ceil(percent * n / 100) - 1
    return F.ceil(percent * (n_a + n_b) / (100 + percent)) - F.greatest(not_looked_up(n_a), not_looked_up(n_b))


def _may_differ(n_a: Column, n_b: Column, percent: int) -> Column:
    """How many shingles two similar sets of these sizes hold at most that the other one lacks."""
    return n_a + n_b - 2 * F.ceil(percent * (n_a + n_b) / (100 + percent))


def _differing() -> Column:
    """In how many bits ``sketch_a`` and ``sketch_b`` differ."""
    return sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_LENGTH)), F.lit(0))


def _linked(documents: DataFrame, classes: DataFrame, pairs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs of classes (``a, b``) that are similar, by their whole sets."""
    spark = documents.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    # A filter of fixed size tells tasks which texts to read, so texts are not shuffled. Others that it lets pass do no harm.
    filled = (classes.join(wanted, "key").select(bit.alias("bit"))
              .groupBy((F.col("bit") / 64).cast("int").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    chosen = spark.sparkContext.broadcast(words)
    map_batches(documents.select("text", bit.alias("bit")), lambda batches: _sets(batches, width, chosen),
                "key long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.schema("key long, shingles binary").parquet(f"{folder}/sets")
    joined = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    map_batches(joined, lambda batches: _probe(batches, percent), "a long, b long").distinct().write.parquet(f"{folder}/links")
    return spark.read.schema("a long, b long").parquet(f"{folder}/links")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_folder(spark, "shingles"),
                          width=4, percent=85)
