"""Business rules of the risk warehouse, gathered in one frozen object.

Every threshold, label and lookup that decides a feature value lives here, so a
job can be re-run with other rules without touching the transformations.  The
defaults are the rules the warehouse is specified with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RiskRules:
    # Ages outside [min_valid_age, max_valid_age] are treated as unknown.
    min_valid_age: int = 1
    max_valid_age: int = 99
    # Age groups: (label, lowest age, highest age), both ends inclusive; any
    # other age, unknown included, falls into `other_age_group`.
    age_groups: tuple[tuple[str, int, int], ...] = (
        ("18-24", 18, 24),
        ("25-34", 25, 34),
        ("35-44", 35, 44),
        ("45-54", 45, 54),
        ("55-64", 55, 64),
    )
    other_age_group: str = "65+"
    # Customer activity: transactions in the trailing window before the latest
    # transaction of the whole table.
    activity_window_days: int = 30
    customer_low_max: int = 5
    customer_medium_max: int = 15
    # Device activity: lifetime transactions on the device.
    device_low_max: int = 20
    device_medium_max: int = 100
    # Amount buckets: below low_amount is Low, up to high_amount inclusive is
    # Medium, above (or unknown) is High.  High value means above high_amount.
    low_amount: int = 10000
    high_amount: int = 50000
    # Night is the hours night_first_hour..night_last_hour inclusive; weekend
    # days use Sunday = 0 .. Saturday = 6.
    night_first_hour: int = 0
    night_last_hour: int = 6
    weekend_days: tuple[int, ...] = (0, 6)
    # Burst window of the per-customer transaction count, in hours.
    burst_window_hours: int = 24
    # Merchant state -> region; any other state is `other_region`.
    state_regions: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("South West", ("Lagos", "Oyo")),
        ("Central", ("Abuja",)),
        ("North", ("Kano", "Kaduna")),
    )
    other_region: str = "Other"
    # Risk classes recognised in merchant data (compared upper-cased).
    high_risk_label: str = "High"
    low_risk_label: str = "Low"
    default_risk_label: str = "Medium"
    failed_status: str = "Failed"
    # Fixed-point types of staged amounts and coordinates.
    amount_precision: tuple[int, int] = (12, 2)
    coordinate_precision: tuple[int, int] = (9, 6)
    # Hour buckets used to split hot keys in time-ordered operators.
    time_bucket_hours: int = 1


DEFAULT_RULES = RiskRules()


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date | None:
    """Parse an `as_of` date; None means the date of the run."""
    if as_of is None or isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))
