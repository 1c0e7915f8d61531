"""Column expressions shared by the operators."""

from .columns import (
    date_text,
    decimal_text,
    endpoint_url,
    nan_to_null,
    pct_change,
    report_version,
    shift_days,
    url_param,
    values_differ,
)

__all__ = [
    "date_text", "decimal_text", "endpoint_url", "nan_to_null", "pct_change",
    "report_version", "shift_days", "url_param", "values_differ",
]
