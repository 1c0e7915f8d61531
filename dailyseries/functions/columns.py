"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A stored NaN read as NULL, so it neither poisons a mean nor passes a bound."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def pct_change(cur: Column | str, prev: Column | str, eps: float = 1e-9) -> Column:
    """Percent change from ``prev`` to ``cur``.

    NULL when either side is NULL or when ``|prev| <= eps``.  The divisor keeps
    its sign, so going from -10 to -5 gives -50.
    """
    cur, prev = _col(cur), _col(prev)
    return F.when(
        prev.isNotNull() & (F.abs(prev) > F.lit(eps)) & cur.isNotNull(),
        (cur - prev) / prev * F.lit(100.0),
    )


def shift_days(d: Column | str | dt.date, n: Column | int) -> Column:
    """``d`` moved by ``n`` days (negative looks back)."""
    d = F.lit(d) if isinstance(d, dt.date) else _col(d)
    return F.date_add(d, n if isinstance(n, Column) else F.lit(n))


def date_text(d: Column | str) -> Column:
    """An ISO ``yyyy-MM-dd`` string of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def decimal_text(c: Column | str) -> Column:
    """A typed number read as a double after trimming white space.

    Plain and exponent forms are accepted; empty or non-numeric text gives NULL,
    whatever the session's ANSI setting.
    """
    return F.trim(_col(c)).try_cast("double")


def endpoint_url(host: Column | str, scheme: str = "https", path: str = "/v1/forecast") -> Column:
    """The forecast endpoint for a typed API host.

    Trims white space, then trailing slashes; keeps an ``http://`` or
    ``https://`` prefix in any letter case, else adds ``scheme://``; then
    appends ``path``.  The host keeps its case.
    """
    h = F.regexp_replace(F.regexp_replace(_col(host), r"^\s+|\s+$", ""), "/+$", "")
    has_scheme = F.lower(h).startswith("http://") | F.lower(h).startswith("https://")
    base = F.when(has_scheme, h).otherwise(F.concat(F.lit(f"{scheme}://"), h))
    return F.concat(base, F.lit(path))


def url_param(url: Column | str, name: str) -> Column:
    """The value of query parameter ``name`` in a URL, NULL if absent."""
    return F.nullif(F.regexp_extract(_col(url), rf"[?&]{name}=([^&#]*)", 1), F.lit(""))


def report_version(fetched_at: Column | str, payload_id: Column | str) -> Column:
    """A number of at least 0 that orders reports by ``fetched_at``, then ``payload_id``.

    Unlike a struct of the two it has a fixed size, so Spark can keep the latest report of each key in a hash table
    instead of sorting all reports.
    """
    since = _col(fetched_at) - F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")
    micros = (since.cast("interval second").cast("decimal(18,6)") * F.lit(1_000_000)).cast("decimal(18,0)")
    # 2**64 ids fit between two times; ids may be negative.
    return (F.coalesce(micros, F.lit(0)).cast("decimal(18,0)") * F.lit(Decimal(1 << 64))
            + F.coalesce(_col(payload_id).cast("decimal(20,0)") + F.lit(Decimal(1 << 63)), F.lit(0))).cast("decimal(38,0)")


def values_differ(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs, two NULLs counting as equal."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out
