"""Data-quality checks.  A check returns the offending rows; none means it passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL_COLUMNS = ["location_name", "observation_date", "is_forecast", "temp_max"]
PCT_CHECK = "pct_change_within_150"
PCT_COLUMN = "temp_max_pct_change_vs_prior_day"


def _missing(c: str, df: DataFrame):
    col = F.col(c)
    dtype = df.schema[c].dataType.typeName()
    return col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull()


def check_not_null(mart: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per mart row and failed not-null check (NaN counts as NULL).

    A single pass: each row carries an array of the checks it fails, which is
    exploded, so rows that pass produce nothing.
    """
    failed = F.filter(
        F.array(*[F.when(_missing(c, mart), F.lit(f"not_null_{c}")) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return mart.select(
        F.explode(failed).alias("check_name"),
        "location_name", "observation_date", "is_forecast",
    )


def check_pct_bounds(mart: DataFrame, bound: float = 150.0, column: str = PCT_COLUMN) -> DataFrame:
    """Mart rows whose percent change is above ``bound`` in absolute value; the bound passes."""
    return mart.where(F.col(column).isNotNull() & (F.abs(F.col(column)) > F.lit(bound)))


def quality_gate(mart: DataFrame, bound: float = 150.0,
                 columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Five rows, one per check, with ``failing_rows`` and ``passed``.

    All five counts come from one aggregate over the mart, then an unpivot.
    """
    pct = F.col(PCT_COLUMN)
    counts = mart.agg(
        *[F.count_if(_missing(c, mart)).alias(f"not_null_{c}") for c in columns],
        F.count_if(pct.isNotNull() & (F.abs(pct) > F.lit(bound))).alias(PCT_CHECK),
    )
    names = [f"not_null_{c}" for c in columns] + [PCT_CHECK]
    return counts.unpivot([], names, "check_name", "failing_rows").select(
        "check_name",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
    )


def gate_passes(gate: DataFrame) -> bool:
    """True when every check of ``quality_gate`` passed (one small action)."""
    return gate.where(~F.col("passed")).limit(1).count() == 0


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with a NULL part or held by more than one row, with ``rows`` = their count.

    Grouping keeps NULL keys as groups of their own; the count is partially
    aggregated before the shuffle.
    """
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("problem", F.when(null_part, F.lit("null_key"))
                    .when(F.col("rows") > 1, F.lit("duplicate")))
        .where(F.col("problem").isNotNull())
    )


def require_unique_keys(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """``df`` unchanged after checking that its keys are unique and not NULL.

    Runs one aggregate job at once and raises, so nothing is written from a
    batch that breaks the declared key.
    """
    bad = key_violations(df, keys)
    n_bad = bad.limit(1).count()
    if n_bad:
        sample = bad.limit(5).collect()
        raise ValueError(f"{what}: key {keys} has NULL or repeated values, e.g. {sample}")
    return df
