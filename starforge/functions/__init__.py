"""Column expressions shared by the operators (all native Spark functions)."""

from starforge.functions.expressions import (
    MONTH_NAMES,
    audit_stamp,
    change_detect,
    date_key,
    error_reason,
    fiscal_month,
    fiscal_year,
    month_key,
    month_name,
    normalize_key,
    null_default,
    previous_day_key,
    sentinel,
    truncate_strings,
    ts_ntz,
)
