"""One frozen configuration object for every tolerance, enum and target the jobs use."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Config:
    # Money tolerances (euros) for price and revenue comparisons in Silver.
    price_tolerance_eur: Decimal = Decimal("0.02")
    revenue_tolerance_eur: Decimal = Decimal("0.02")
    # Bronze arithmetic tolerance and the return discount tolerance (percentage points).
    bronze_tolerance_eur: Decimal = Decimal("0.02")
    discount_tolerance_pct: Decimal = Decimal("0.05")
    # A return on day 30 after the sale is still allowed.
    max_return_window_days: int = 30

    # Accepted enum values, compared case-sensitively after trimming.
    source_systems: tuple[str, ...] = ("SAP_POS", "LEGACY_POS_CSV")
    sales_channels: tuple[str, ...] = ("IN_STORE",)
    order_statuses: tuple[str, ...] = ("Completed", "Voided")
    currencies: tuple[str, ...] = ("EUR",)
    payment_types: tuple[str, ...] = ("Card", "Cash", "Apple_Pay", "Google_Pay", "Voucher", "Gift_Card")
    terminal_types: tuple[str, ...] = ("CASHIER", "SELF_CHECKOUT")
    return_reasons: tuple[str, ...] = ("Changed_Mind", "Damaged", "Wrong_Item", "Defective", "Expired")
    gender_codes: tuple[str, ...] = ("M", "F", "D", "U")
    vat_rates: tuple[str, ...] = ("0.07", "0.19")

    # The catalogue spells the house brand 'bulk'; the tills spell it as below.
    house_brand_alias: str = "bulk"
    house_brand: str = "HB-Classic"

    # Age limits: analytical range in Silver, plausibility range in Bronze.
    analytical_age_min: int = 18
    analytical_age_max: int = 100
    plausible_age_min: int = 0
    plausible_age_max: int = 120

    # Till quality-flag class targets in percent, and the allowed deviation.
    flag_class_targets: tuple[tuple[str, str], ...] = (
        ("OK", "97.2"), ("WARN", "1.5"), ("ERR", "0.9"), ("INFO", "0.4"),
    )
    flag_class_tolerance_pct: Decimal = Decimal("0.75")
    walk_in_target_pct: Decimal = Decimal("10")
    walk_in_tolerance_pct: Decimal = Decimal("2")

    # Price history horizon checked by the coverage audit, and the longest promotion.
    horizon_start: str = "2024-01-01"
    horizon_end: str = "2025-12-31"
    max_promo_days: int = 7

    # Target rows per range partition when ranking a dimension that grows with the data.
    rank_rows_per_partition: int = 250_000

    extra: dict = field(default_factory=dict, compare=False)


DEFAULT = Config()
