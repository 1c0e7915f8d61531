"""Secret scans with an incremental ledger of text versions.

Texts are content-addressed: equal texts are one blob, whatever the number of
documents or paths that hold it.  The ledger records which blob was scanned with
which version of the rules and what was found.  A scan reads only pairs of blob
and rule version that the ledger lacks, adds them, and joins the findings back to every
document.  A second scan of a grown corpus therefore costs only its new texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..store import new_workspace
from .spans import FOUND, SPANS, count_kind, joined, masked, match_places, named_spans, of_kinds


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count if ``group`` of them is long enough.

    A text without any of the ``hints`` (plain strings) cannot match and is not searched.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hints: tuple[str, ...] = ()


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=6, group=2, hints=("=", ":")),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20, hints=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
               hints=("PRIVATE KEY-----",)),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hints=("eyJ",)),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
)
BASE_KINDS = ["assign", "access", "hex"]
LEDGER = f"blob string, rule_version string, spans {SPANS}"


def rule_version(rules: tuple[SecretRule, ...]) -> str:
    return sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans that the rules find in ``text``, by start."""

    def places_of(rule: SecretRule) -> Column:
        return match_places(
            text, rule.pattern, lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least)

    kinds = []
    for rule in rules:
        if rule.hints:
            hinted = F.lit(False)
            for hint in rule.hints:
                hinted = hinted | F.contains(text, F.lit(hint))
        else:
            hinted = text.rlike(rule.pattern)
        kinds.append((rule.kind, F.when(hinted, places_of(rule)).otherwise(F.array().cast(FOUND))))
    return named_spans(kinds)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan(documents: DataFrame, ledger: str, text: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``documents`` with the column ``secrets``: the spans found in each text, from the ledger at that path.

    A NULL text counts as an empty one.  Spans are in code points, end exclusive.  An existing column
    ``secrets`` is replaced.
    """
    spark, version = documents.sparkSession, rule_version(rules)
    addressed = documents.drop("secrets").withColumn(
        "__blob", F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256))
    seen = _read_ledger(spark, ledger).where(F.col("rule_version") == version)
    unseen = (addressed.select(F.col("__blob").alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]))
    unseen.select("blob", F.lit(version).alias("rule_version"), find_secrets(F.col("text"), rules).alias("spans")) \
        .write.mode("append").parquet(ledger)
    findings = (_read_ledger(spark, ledger).where((F.col("rule_version") == version) & (F.size("spans") > 0))
                .groupBy(F.col("blob").alias("__blob")).agg(F.any_value("spans").alias("secrets")))
    return (addressed.join(findings, "__blob", "left").drop("__blob")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS))))


def redact(documents: DataFrame, ledger: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``mask``; other columns stay."""
    found = scan(documents, ledger, text)
    return found.withColumn(text, masked(F.col(text), F.col("secrets"), mask)).drop("secrets")


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, with a new ledger."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan(documents, f"{new_workspace(spark, 'secrets')}/ledger").select("doc_id", "secrets")
    base = of_kinds(F.col("secrets"), BASE_KINDS)
    return found.select(
        "doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
