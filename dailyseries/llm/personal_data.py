"""Personal data found by fixed patterns and by the labels that such data tends to follow.

E-mail addresses, phone numbers, card numbers and IP addresses have patterns of their own.
They are also seeds: texts introduce them by certain words ("phone: ...", "call me at ..."), and
the same words introduce identifiers that no fixed pattern knows.  The one to three words before
a value are its labels; labels and values form a graph.  In each round a label is scored by the
share of its values that are held to be personal, and a value by its labels.  A label of high score
that mostly stands before such values, unlike "of" or "the", is trusted: every identifier after it
is reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..store import new_workspace
from .columns import let, total
from .spans import FOUND, SPANS, count_kind, joined, match_places, named_spans, of_kinds

# Possessive repeats find the same places without a step of recursion for every repeat, which ends the JVM on long numbers.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

#: What looks like an identifier, whole: digits in groups, or a word with digits in it.
IDENTIFIER = (r"""(?<![^\s,;:=#("'<\[])(?:[+(]{0,2}[0-9][0-9\x20()./-]*[0-9](?![\p{L}\p{N}_@-])"""
              r"""|[^\s,;:=#0-9]*+[0-9](?:[^\s,;]*[^\s,;.!?)\]}>"'])?)""")
IDENTIFIER_DIGITS = 3
LABEL_WORDS = 3
#: Labels are looked for in so many characters before a value.
LABEL_REACH = 100
ROUNDS = 3
#: A label needs this score, and this many different values, to discover new ones.
LEAST_SCORE, LEAST_VALUES = 0.8, 10
#: At least this share of a label's places in all texts must have an identifier after it.
LEAST_USE = 0.25


def passes_luhn(number: Column) -> Column:
    """Whether the digits of ``number``, every second one from the right doubled, add up to a multiple of ten."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("long")).otherwise(
        F.call_function("div", d.cast("long") * 2, F.lit(10)) + d.cast("long") * 2 % 10)
    return total(F.transform(F.filter(digits, lambda d: d != ""), value)) % 10 == 0


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def find_personal_data(text: Column) -> Column:
    """Spans of the four fixed patterns in ``text``, by start."""
    parts = lambda m: F.forall(F.split(m, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3)
                               & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    kinds = (
        ("email", EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        ("ip", IP, text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), parts),
        ("card", CARD, text.rlike(r"[0-9]([\x20-]?[0-9]){13}"),
         lambda m: F.when(_digits(m).between(14, 19), passes_luhn(m)).otherwise(F.lit(False))),
        ("phone", PHONE, F.contains(text, F.lit("+")), lambda m: _digits(m).between(10, 15)))
    return named_spans([(kind, F.when(hinted, match_places(text, pattern, valid)).otherwise(F.array().cast(FOUND)))
                        for kind, pattern, hinted, valid in kinds])


def _words(text: Column) -> Column:
    """Words in lower case without brackets and quotes; a sign (``:``, ``=`` or ``#``) ends its word."""
    plain = F.lower(F.translate(text, "()[]{}<>\"'", " " * 10))
    return F.filter(F.split(plain, r"\s+|(?<=[:=#])(?=\S)"), lambda w: w != "")


def _label(words: Column, at: Column, n: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(n)))


def _labels_before(text: Column, start: Column) -> Column:
    """Hashes of the last one, two and three words before ``start``."""
    reach = F.least(start, F.lit(LABEL_REACH))
    # The first word may be cut off where the reach begins.
    whole = lambda words: F.size(words) - (start > LABEL_REACH).cast("int")
    return let(_words(F.substring(text, start - reach + 1, reach)), lambda words: F.filter(
        F.array(*(F.when(whole(words) >= n, _label(words, F.size(words) - n, n)) for n in range(1, LABEL_WORDS + 1))),
        lambda label: label.isNotNull()))


def _all_labels(words: Column) -> Column:
    """Hashes of every one, two and three words in a row."""
    in_a_row = lambda n: F.transform(F.slice(words, n, F.greatest(F.size(words) - n + 1, F.lit(0))),
                                     lambda _, i: _label(words, i, n))
    return F.flatten(F.array(*(in_a_row(n) for n in range(1, LABEL_WORDS + 1))))


def label_scores(values: DataFrame) -> DataFrame:
    """``label, score`` from ``label, value, known``: how surely a label introduces personal data, 0 to 1."""
    edges = values.groupBy("label", "value").agg(F.max(F.col("known").cast("double")).alias("seed"))
    enough = edges.groupBy("label").count().where(F.col("count") >= LEAST_VALUES).select("label")
    edges = edges.join(enough, "label").checkpoint()
    scored = edges.withColumn("held", F.col("seed"))
    for _ in range(ROUNDS):
        labels = scored.groupBy("label").agg((F.sum("held") / (F.count("*") + 1)).alias("score"))
        support = edges.join(labels, "label").groupBy("value").agg(F.avg("score").alias("support"))
        scored = edges.join(support, "value").withColumn("held", F.greatest("seed", "support")).checkpoint()
    return labels.where(F.col("score") >= LEAST_SCORE)


def trusted_labels(values: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """``label`` of high score that introduces identifiers wherever it stands in ``texts``, not just now and then."""
    values.join(label_scores(values).select("label"), "label").groupBy("label").agg(F.count("*").alias("n_values")) \
        .write.parquet(folder)
    labels = values.sparkSession.read.parquet(folder)
    # Unlike explode_outer(), explode() puts a filter on its input, which can repeat the split.
    uses = (texts.select(_words(F.col("text")).alias("words")).select(F.explode_outer(_all_labels(F.col("words"))).alias("label"))
            .join(labels, "label").groupBy("label").agg(F.count("*").alias("n_uses"), F.first("n_values").alias("n_values")))
    return uses.where(F.col("n_values") >= LEAST_USE * F.col("n_uses")).select("label")


def detect(documents: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (start, rank, kind, end in code points) for every row of ``documents``.

    Spans of kind ``labelled`` are identifiers that only the words before them give away.  A NULL text is an
    empty one.  All places are kept in the new folder ``folder`` while labels are scored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    identifiers = F.when(F.rlike("text", F.lit("[0-9]")), match_places(
        F.col("text"), IDENTIFIER, lambda m: _digits(m) >= IDENTIFIER_DIGITS)).otherwise(F.array().cast(FOUND))
    place = lambda s, known: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.lit(known).alias("known"),
        F.xxhash64(F.substring(F.col("text"), s.start + 1, s.end - s.start)).alias("value"),
        _labels_before(F.col("text"), s.start).alias("labels"))
    unknown = F.filter("identifiers", lambda i: ~F.exists("spans", lambda s: (s.start < i.end) & (i.start < s.end)))
    (rows.select(key, "text", find_personal_data(F.col("text")).alias("spans"), identifiers.alias("identifiers"))
     .select(F.monotonically_increasing_id().alias("row"), key, "spans", F.concat(
         F.transform("spans", lambda s: place(s, True)), F.transform(unknown, lambda s: place(s, False))).alias("places"))
     .write.parquet(f"{folder}/places"))
    found = spark.read.parquet(f"{folder}/places")
    values = found.select("row", F.inline("places")).withColumn("label", F.explode("labels")).drop("labels")
    discovered = (values.where(~F.col("known")).join(trusted_labels(values, rows, f"{folder}/labels"), "label")
                  .groupBy("row").agg(F.collect_set(F.struct(
                      "start", F.lit(len(KINDS)).alias("rank"), F.lit("labelled").alias("kind"), "end")).cast(SPANS).alias("discovered")))
    return found.select("row", key, "spans").join(discovered, "row", "left").select(key, F.when(
        F.col("discovered").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "discovered"))).alias("spans"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = detect(documents, f"{new_workspace(spark, 'personal-data')}/labelled")
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(of_kinds(F.col("spans"), KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
