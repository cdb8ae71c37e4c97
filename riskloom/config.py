"""Job configuration: which columns play which role, and the fixed choices."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DevConfig:
    """Development sample roles and split rules."""

    target: str = "default_flag"
    date: str = "snapshot_date"
    segment: str = "x_segment"
    id: str = "cust_id"
    score: str = "pd"
    oot_start: str = "2021-08-01"
    test_share: float = 0.20
    test_enabled: bool = False
    min_pool_for_test: int = 20
    max_bins: int = 4
    woe_variables: tuple[str, ...] = ("x_util", "x_income", "x_inq_cnt")
    raw_model_variables: tuple[str, ...] = ("x_util", "x_income", "x_inq_cnt", "x_tenure_m", "x_dpd_max")
    given_woe_inputs: tuple[str, ...] = ("woe_util", "woe_dpd")
    excluded_from_iv: tuple[str, ...] = ("cust_id", "default_flag", "pd", "rating_grade")


@dataclass(frozen=True)
class MonitorConfig:
    """Monitoring roles: reference sample against live periods."""

    target: str = "default_flag"
    date: str = "snapshot_date"
    score: str = "pd"
    score_kind: str = "pd"  # 'pd', 'rating' or 'auto' (decided on the reference)
    id: str = "cust_id"
    segment: str = "x_segment"
    freq: str = "M"  # 'M' month or 'Q' quarter
    maturity_months: int = 12
    as_of: str = "2024-12-31"
    variables: tuple[str, ...] = ("x_util", "x_income", "x_inq_cnt", "x_tenure_m", "x_dpd_max")
    woe_variables: tuple[str, ...] = ("woe_util", "woe_dpd")
    ingest: str = "ingest_ts"
    extra: dict = field(default_factory=dict)
