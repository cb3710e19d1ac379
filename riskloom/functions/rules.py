"""Risk rules as Column expressions: validity checks, flags and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RiskRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_age(age: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    """The age if it lies in the valid range, else NULL; the row is kept."""
    a = _col(age)
    return F.when((a >= rules.min_valid_age) & (a <= rules.max_valid_age), a).cast("int")


def repair_last_seen(first: Column | str, last: Column | str) -> Column:
    """Last sighting if it is known and not before the first, else the first.

    A NULL first sighting therefore erases a valid last sighting.
    """
    f, l_ = _col(first), _col(last)
    return F.when(f.isNotNull() & l_.isNotNull() & (l_ >= f), l_).otherwise(f)


def flag_equals(c: Column | str, value: str) -> Column:
    """1 if the text equals `value` exactly, else 0 (also for NULL)."""
    return F.when(_col(c) == F.lit(value), 1).otherwise(0).cast("int")


def age_group(age: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    a = _col(age)
    out = None
    for label, lo, hi in rules.age_groups:
        cond = a.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(rules.other_age_group)


def txn_frequency_bucket(n_recent: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    n = F.coalesce(_col(n_recent), F.lit(0))
    return (
        F.when(n == 0, "No Activity")
        .when(n <= rules.customer_low_max, "Low")
        .when(n <= rules.customer_medium_max, "Medium")
        .otherwise("High")
    )


def device_activity_bucket(n_txns: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    n = F.coalesce(_col(n_txns), F.lit(0))
    return (
        F.when(n == 0, "Inactive")
        .when(n <= rules.device_low_max, "Low")
        .when(n <= rules.device_medium_max, "Medium")
        .otherwise("High")
    )


def reused_device_flag(n_customers: Column | str) -> Column:
    return F.when(F.coalesce(_col(n_customers), F.lit(0)) > 1, 1).otherwise(0).cast("int")


def validated_risk_category(risk: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    """High or Low in any case, anything else (NULL and empty too) Medium."""
    u = F.upper(_col(risk))
    return (
        F.when(u == rules.high_risk_label.upper(), rules.high_risk_label)
        .when(u == rules.low_risk_label.upper(), rules.low_risk_label)
        .otherwise(rules.default_risk_label)
    )


def state_region(state: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    s = _col(state)
    out = None
    for region, states in rules.state_regions:
        cond = s.isin(*states)
        out = F.when(cond, region) if out is None else out.when(cond, region)
    return out.otherwise(rules.other_region)


def amount_bucket(amount: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    """Below the low threshold Low, up to the high one inclusive Medium, else High.

    An unknown amount is High.
    """
    a = _col(amount)
    return (
        F.when(a < rules.low_amount, "Low")
        .when(a.between(rules.low_amount, rules.high_amount), "Medium")
        .otherwise("High")
    )


def is_night(hour: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    return _col(hour).between(rules.night_first_hour, rules.night_last_hour)


def is_weekend(dow: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    return _col(dow).isin(*rules.weekend_days)


def is_high_value(amount: Column | str, rules: RiskRules = DEFAULT_RULES) -> Column:
    return _col(amount) > rules.high_amount
