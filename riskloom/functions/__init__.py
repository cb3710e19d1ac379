"""Column expressions used by the warehouse: text, calendar, numeric and rules."""

from riskloom.functions.calendar import (
    calendar_date,
    day_of_week_sunday0,
    epoch_micros,
    hour_start,
    midnight,
    minus_days,
    txn_hour,
)
from riskloom.functions.numeric import fixed_decimal, safe_ratio, share, zero_fill
from riskloom.functions.rules import (
    age_group,
    amount_bucket,
    device_activity_bucket,
    flag_equals,
    is_high_value,
    is_night,
    is_weekend,
    repair_last_seen,
    reused_device_flag,
    state_region,
    txn_frequency_bucket,
    valid_age,
    validated_risk_category,
)
from riskloom.functions.text import (
    clean_person_name,
    clean_text,
    collapse_whitespace,
    is_blank,
    title_case,
    trim_spaces,
)

__all__ = [
    "age_group", "amount_bucket", "calendar_date", "clean_person_name", "clean_text",
    "collapse_whitespace", "day_of_week_sunday0", "device_activity_bucket", "epoch_micros",
    "fixed_decimal", "flag_equals", "hour_start", "is_blank", "is_high_value", "is_night",
    "is_weekend", "midnight", "minus_days", "repair_last_seen",
    "reused_device_flag", "safe_ratio", "share", "state_region", "title_case", "trim_spaces",
    "txn_frequency_bucket", "txn_hour", "valid_age", "validated_risk_category", "zero_fill",
]
