"""Central configuration of business thresholds and labels.

Every job takes a `BusinessRules`; override fields with `dataclasses.replace` or from JSON.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace
from datetime import date

from tallylake.functions.ladders import CaseWhenRules

# Labels referenced by flags and reports.
HIGH_VALUE = "High Value"
UNPROFITABLE = "Unprofitable"
CHAMPIONS = "Champions"
STAR_PRODUCT = "Star Product"
SLOW_MOVER = "Slow Mover"
CLASS_A = "A - High Value"
CLASS_B = "B - Medium Value"
CLASS_C = "C - Low Value"
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class BusinessRules:
    """The reporting date and the classification rules for sales lines, customers and products."""

    reporting_date: date
    order_value: CaseWhenRules
    profitability: CaseWhenRules
    price_tier: CaseWhenRules
    bulk_quantity: int
    season: CaseWhenRules
    recency: CaseWhenRules
    frequency: CaseWhenRules
    monetary: CaseWhenRules
    segment: CaseWhenRules
    lapsing_segments: tuple[str, ...]
    best_segments: tuple[str, ...]
    abc_cuts: tuple[int, int]
    product_status: CaseWhenRules
    # Duplicate dimension keys cause join fan-out. Set this to fail instead of only reporting them.
    require_unique_dimensions: bool = False

    @property
    def abc_class(self) -> CaseWhenRules:
        """ABC classification rules by cumulative revenue share, including the current product."""
        cutoff_a, cutoff_b = self.abc_cuts
        return CaseWhenRules(
            {
                f"cumulative_revenue_pct <= {cutoff_a}": CLASS_A,
                f"cumulative_revenue_pct <= {cutoff_b}": CLASS_B,
            },
            CLASS_C,
        )

    def to_json(self) -> str:
        """Serialize all fields to the JSON format accepted by `with_json`."""
        return json.dumps(asdict(self), default=date.isoformat)

    def with_json(self, json_text: str) -> BusinessRules:
        """Return a copy of these rules with overrides from a JSON object applied.

        Specify `CaseWhenRules` fields as `{"steps": {"condition": label, ...}, "otherwise": label}`.
        """
        overrides = json.loads(json_text)
        unknown_fields = overrides.keys() - {field.name for field in fields(self)}
        if unknown_fields:
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown_fields))}")
        parsers = {
            date: date.fromisoformat,
            CaseWhenRules: lambda spec: CaseWhenRules(**spec),
        }
        for name, value in overrides.items():
            field_type = type(getattr(self, name))
            overrides[name] = parsers.get(field_type, field_type)(value)
        return replace(self, **overrides)


# Default thresholds and labels for sales lines, customers and products.
DEFAULT_RULES = BusinessRules(
    reporting_date=date(2008, 12, 31),
    order_value=CaseWhenRules(
        {
            "total_sales >= 5000": HIGH_VALUE,
            "total_sales >= 1000": "Medium Value",
            "total_sales >= 100": "Low Value",
        },
        "Micro Transaction",
    ),
    profitability=CaseWhenRules(
        {
            "profit_margin_pct >= 40": "Highly Profitable",
            "profit_margin_pct >= 25": "Profitable",
            "profit_margin_pct >= 10": "Moderately Profitable",
            "profit_margin_pct > 0": "Low Profit",
        },
        UNPROFITABLE,
    ),
    price_tier=CaseWhenRules(
        {"list_price >= 1000": "Premium", "list_price >= 100": "Mid-Range"},
        "Budget",
    ),
    bulk_quantity=20,
    season=CaseWhenRules(
        {
            "month_num IN (12, 1, 2)": "Winter",
            "month_num IN (3, 4, 5)": "Spring",
            "month_num IN (6, 7, 8)": "Summer",
        },
        "Fall",
    ),
    recency=CaseWhenRules(
        {
            "days_since_last_purchase <= 30": 5,
            "days_since_last_purchase <= 90": 4,
            "days_since_last_purchase <= 180": 3,
            "days_since_last_purchase <= 365": 2,
        },
        1,
    ),
    frequency=CaseWhenRules(
        {
            "total_orders >= 20": 5,
            "total_orders >= 10": 4,
            "total_orders >= 5": 3,
            "total_orders >= 2": 2,
        },
        1,
    ),
    monetary=CaseWhenRules(
        {
            "lifetime_value >= 10000": 5,
            "lifetime_value >= 5000": 4,
            "lifetime_value >= 1000": 3,
            "lifetime_value >= 100": 2,
        },
        1,
    ),
    segment=CaseWhenRules(
        {
            "rfm_score >= 13": CHAMPIONS,
            "rfm_score >= 10 AND recency_score >= 4": "Loyal Customers",
            "rfm_score >= 10": "At Risk",
            "rfm_score >= 7 AND monetary_score >= 4": "Big Spenders",
            "rfm_score >= 7": "Potential Loyalists",
            "recency_score >= 4 AND frequency_score <= 2": "New Customers",
            "recency_score <= 2 AND frequency_score >= 3": "Hibernating",
            "recency_score <= 2": "Lost Customers",
        },
        "Occasional Buyers",
    ),
    lapsing_segments=("At Risk", "Hibernating", "Lost Customers"),
    best_segments=(CHAMPIONS, "Loyal Customers", "Big Spenders"),
    abc_cuts=(80, 95),
    product_status=CaseWhenRules(
        {
            f"abc_classification = '{CLASS_A}' AND avg_profit_margin_pct >= 30": STAR_PRODUCT,
            f"abc_classification = '{CLASS_A}'": "High Volume",
            f"abc_classification = '{CLASS_C}' AND units_sold < 100": SLOW_MOVER,
            "avg_profit_margin_pct < 10": "Low Margin",
        },
        "Standard",
    ),
)
