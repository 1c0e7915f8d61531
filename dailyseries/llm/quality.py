"""Quality rules for documents: a threshold table compiled into one projection.

Every rule bounds one ratio or count of a text.  The table is data, so rules
can be added or changed without touching the plan: ``verdict`` turns it into
one boolean expression that Spark evaluates with the ratios in a single pass
over the documents, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import let, total, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans des du elle en est et la le les ne par pas pour que qui sur un une "
    "al con de del el es las lo los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= measure <= high``; an absent bound is not checked."""

    measure: str
    low: float | None = None
    high: float | None = None


#: The production thresholds. Measures are the columns and ratios that ``measure`` computes.
RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=2, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.02),
    Rule("duplicate_line_share", high=0.5),
    Rule("repeated_word_share", high=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice, first occurrence included."""
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        # Sorting plain numbers that carry the position in their low part is far cheaper than sorting structs.
        n = F.size(hashes).cast("long")
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("div", h, 2 * n) * n + i))
        order = F.transform(packed, lambda x: F.pmod(x, n).cast("int"))

        def repeated(order: Column, h: Column) -> Column:
            same = lambda k, other: F.coalesce(F.get(h, k) == F.get(h, other), F.lit(False))
            return F.sort_array(F.filter(order, lambda _, k: same(k, k + 1) | same(k, k - 1)))

        starts = let(order, lambda o: let(F.transform(o, lambda i: F.get(hashes, i)), lambda h: repeated(o, h)))
        return let(starts, lambda p: total(F.transform(
            p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3)).cast("long"))))

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long")))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one struct column ``measures``: the counts and ratios rules refer to.

    A NULL text counts as an empty one; ratios of texts without words or lines are 0.
    """
    def counted(body: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"))

    def shares(m: Column) -> Column:
        share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        return F.struct(
            m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
            m.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words.alias("n_repeat_words"),
            share(m.word_chars, m.n_words).alias("mean_word_length"),
            share(m.n_symbols, m.n_words).alias("symbols_per_word"),
            share(m.n_stop_words, m.n_words).alias("stop_word_share"),
            share(m.n_dup_lines, m.n_lines).alias("duplicate_line_share"),
            share(m.n_repeat_words, m.n_words).alias("repeated_word_share"))

    lines_of = lambda body: F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.withColumn("measures", let(F.coalesce(F.col(text), F.lit("")), lambda body: let(
        words_of(body), lambda words: let(lines_of(body), lambda lines: let(counted(body, words, lines), shares)))))


def verdict(rules: tuple[Rule, ...] = RULES, measures: str = "measures") -> Column:
    """One boolean column: whether all ``rules`` hold."""
    holds = F.lit(True)
    for rule in rules:
        value = F.col(f"{measures}.{rule.measure}")
        if rule.low is not None:
            holds = holds & (value >= rule.low)
        if rule.high is not None:
            holds = holds & (value <= rule.high)
    return holds


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, the two basic limits and the verdict of the rules for every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    return measure(documents).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", failed.alias("base_failed"), (~failed & verdict()).alias("kept"),
        "measures.mean_word_length", "measures.symbols_per_word", "measures.stop_word_share",
        "measures.duplicate_line_share")
