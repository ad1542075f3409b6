"""Small source tables in which nearly every row is an edge case. All data, even malformed payloads, is synthetic."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path
from typing import Any

from tests.support import (
    HOT_KEY_ROWS,
    Record,
    day,
    make_timestamp,
    make_report,
    make_touchpoint,
    write_tables,
)

PLATFORMS = [
    "amazon",
    "amazon",
    "amazon",
    "walmart",
    "walmart",
    "Amazon",
    "walmart ",
    "quorvia",
    None,
]
CAMPAIGNS = [*(f"c{index}" for index in range(9)), "C0", "ç", "😀", "￮", ""]
PRODUCTS = ["P1", "P2", "P3", "p1", None]
KEYWORDS = ["shoes", " Shoes ", 'a "b", c\\', "two\r\nlines", "null", "", "靴😀", None]
# The date range spans the start of daylight saving time in New York.
NUM_DAYS = 75


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    return write_tables(
        folder,
        campaign_reports=rng.with_repeats(
            [
                *(_generate_campaign_report(rng) for _ in range(900)),
                *_make_edge_case_reports(),
            ]
        ),
        keyword_reports=rng.with_repeats(
            [_generate_keyword_report(rng) for _ in range(200)]
        ),
        product_reports=rng.with_repeats(
            [_generate_product_report(rng) for _ in range(250)]
        ),
        product_costs=rng.with_repeats(
            [_generate_ledger_posting(rng) for _ in range(200)]
        ),
        touchpoints=rng.with_repeats(
            [
                *(_generate_touchpoint(rng, index) for index in range(700)),
                *_make_edge_case_touchpoints(),
            ]
        ),
        feed_records=[_generate_feed_record(rng, index) for index in range(400)],
        campaign_settings=[
            _settings(rng, name)
            for name in (*CAMPAIGNS[1:], "steady", "cancelled", "never_ran")
        ],
        cash_flows=rng.with_repeats(
            [_generate_cash_flow(rng, index) for index in range(120)]
        ),
        experiment_days=rng.with_repeats(
            [_generate_experiment_day(rng) for _ in range(90)]
        ),
    )


def write_skewed_tables(folder: Path, seed: int = 11) -> str:
    """Write tables in which one customer and one duplicated touchpoint each exceed the hot-key threshold."""
    rng = _RandomDataGenerator(seed)
    touchpoints = [
        _generate_touchpoint(rng, index) for index in range(HOT_KEY_ROWS + 1_500)
    ]
    hot_customer_rows = [{**row, "customer_id": "device"} for row in touchpoints[500:]]
    duplicates = [make_touchpoint("copied", "u1", 5, 10)] * (HOT_KEY_ROWS + 1)
    return write_tables(
        folder,
        touchpoints=rng.with_repeats(
            [*touchpoints[:500], *hot_customer_rows, *duplicates]
        ),
        campaign_reports=[_generate_campaign_report(rng) for _ in range(300)],
    )


class _RandomDataGenerator(random.Random):
    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.08 else value

    def money(self, max_value: float) -> float | None:
        return self.maybe(
            self.choice([0, -0.3, 1, 1, 1, 1, 1, 1, 1, 1])
            * round(self.uniform(1, max_value), 2)
        )

    def count(self, max_value: int) -> int | None:
        return self.maybe(self.randint(-1, max_value))

    def dates(self, span: int = NUM_DAYS) -> Record:
        offset = self.randrange(span)
        return {
            "report_date": self.maybe(day(offset)),
            "load_date": day(offset + self.choice([0, 1, 1, 1, 2, 20])),
        }

    def measures(self) -> Record:
        counts = {
            "impressions": self.count(500),
            "clicks": self.count(20),
            "orders": self.count(5),
        }
        return {**counts, "spend": self.money(80), "sales": self.money(300)}

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_campaign_report(rng: _RandomDataGenerator) -> Record:
    return {
        "campaign_id": rng.maybe(rng.choice(CAMPAIGNS)),
        "platform": rng.choice(PLATFORMS),
        "campaign_type": rng.choice(["video", "sponsored_brands", None]),
        "roas": rng.choice([None, math.nan, 2.5]),
        **rng.measures(),
        **rng.dates(),
    }


def _make_edge_case_reports() -> list[Record]:
    """Build reports for three campaigns: constant ROAS, a single day, and corrections that net to exactly 0."""
    steady = [
        make_report("steady", offset, 10, 30)
        for offset in range(NUM_DAYS - 12, NUM_DAYS)
    ]
    cancelled = [
        make_report("cancelled", NUM_DAYS - 2, amount, amount)
        for amount in (0.1, 0.2, -0.3)
    ]
    return [*steady, make_report("once", 3, 5, 50), *cancelled]


def _make_edge_case_touchpoints() -> list[Record]:
    """Build a journey whose conversion timestamp is decades off, so that every time-decay weight underflows to 0."""
    return [
        make_touchpoint(
            f"far{hour}", "far", hour, 10, conversion_timestamp=make_timestamp(-400_000)
        )
        for hour in range(2)
    ]


def _generate_keyword_report(rng: _RandomDataGenerator) -> Record:
    return {
        "keyword_id": rng.choice(["k1", "k2", "unseen", None]),
        "keyword": rng.choice(KEYWORDS),
        "spend": rng.choice([None, 0, 2.5]),
        "sales": rng.choice([None, -1, 7]),
        "avg_position": rng.choice([None, math.nan, 0.0]),
        **rng.dates(span=2),
    }


def _generate_product_report(rng: _RandomDataGenerator) -> Record:
    amounts = {
        name: rng.money(60)
        for name in ("total_sales", "cost_per_unit", "selling_price", "margin_per_unit")
    }
    product = {"asin": rng.choice(PRODUCTS), "platform": rng.choice(PLATFORMS)}
    return {**product, "units_sold": rng.count(9), **amounts, **rng.dates()}


def _generate_ledger_posting(rng: _RandomDataGenerator) -> Record:
    cost_columns = (
        "cost_of_goods_sold",
        "platform_fees",
        "fulfillment_fees",
        "storage_fees",
    )
    costs = {name: rng.money(30) for name in cost_columns}
    terms = {"payment_terms_days": rng.count(90), "carrying_cost_rate": rng.maybe(0.18)}
    return {"asin": rng.choice(PRODUCTS), **costs, **terms, **rng.dates()}


def _generate_touchpoint(rng: _RandomDataGenerator, index: int) -> Record:
    hours = rng.randrange(NUM_DAYS * 2) * 12
    conversion_lag_hours = rng.choice([None, None, -12, -1e-7, 0, 23.99, 24, 100, 800])
    return make_touchpoint(
        f"t{rng.randrange(1000):03}-{index}",
        rng.maybe(
            rng.choice(["", "shared", *(f"u{rng.randrange(160)}" for _ in range(6))])
        ),
        hours,
        rng.choice([None, 0, 0, rng.money(200)]),
        platform=rng.choice(PLATFORMS),
        touchpoint_type=rng.choice(
            ["click", "click", "view", "impression", "CLICK", "None", None]
        ),
        campaign_id=rng.maybe(rng.choice([*CAMPAIGNS, "unreported", "conversion"])),
        keyword_id=rng.choice(["k1", "k2", "unreported", None]),
        conversion_timestamp=(
            None
            if conversion_lag_hours is None
            else make_timestamp(hours + conversion_lag_hours)
        ),
        attribution_weight=rng.choice([None, math.nan, 0.5]),
        received_at=make_timestamp(hours + rng.choice([0, 24, 24.001, 400])),
    )


def _generate_feed_record(rng: _RandomDataGenerator, record_id: int) -> Record:
    platform = rng.choice(["amazon", "walmart"])
    feed = rng.choice(
        [
            "campaigns",
            "campaigns",
            "campaigns",
            "keywords",
            "keywords",
            "products",
            "audiences",
        ]
    )
    string_fields = (
        "campaignId",
        "campaign_id",
        "keywordId",
        "keyword_id",
        "keywordText",
        "keyword",
        "matchType",
        "asin",
    )
    numeric_fields = (
        "impressions",
        "clicks",
        "cost",
        "spend",
        "sales",
        "orders",
        "bid",
        "units_sold",
        "paid_sales",
    )
    fields = {
        **{
            name: rng.maybe(rng.choice(["a", "b", " é\n", ""]))
            for name in string_fields
        },
        **{
            name: rng.choice([0, 3, 7, 4.0, 2.5, -1, "3", "n/a", None, True])
            for name in (*numeric_fields, "organic_sales")
        },
        "reportDate": rng.choice(
            [*["20250301", "20250309"] * 4, "20250230", "2025031", "2025-03-01"]
        ),
        "date": rng.choice(
            [
                *["2025-03-01", "2025-03-09"] * 4,
                "2025-3-1",
                "2025-03-01 ",
                "2025-03-01\n",
            ]
        ),
        "state": rng.choice([*["enabled"] * 6, "ENABLED", "paused", None]),
        "extra": {"state": "enabled", "asin": "nested", "clicks": 99},
    }
    text = json.dumps(
        {name: value for name, value in fields.items() if rng.random() > 0.04},
        indent=rng.maybe(1),
    )
    malformed = [
        None,
        "",
        text[:-1],
        f"{text} x",
        f"{text},{text}",
        f"{text}]",
        f"[{text}]",
        "<html>502</html>",
        "null",
    ]
    payload = rng.choice(malformed) if rng.random() < 0.15 else text
    fetched_at = make_timestamp(24 * rng.randrange(55, 60))
    return {
        "record_id": record_id,
        "platform": platform,
        "feed": feed,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def _settings(rng: _RandomDataGenerator, campaign_id: str) -> Record:
    return {
        "campaign_id": campaign_id,
        "portfolio_id": rng.randrange(5),
        "asin": rng.choice([*PRODUCTS, None, "unsold"]),
        "daily_budget": rng.choice([None, 0, 20, 50]),
        "min_allocation": rng.choice([None, None, 0.1, 0.6]),
        "max_allocation": rng.choice([None, None, 0, 0.3, 0.9]),
        "min_budget": rng.choice([None, 100, 900]),
        "max_budget": rng.choice([None, 500, 2000]),
    }


def _generate_cash_flow(rng: _RandomDataGenerator, flow_id: int) -> Record:
    campaign_id = rng.choice([*CAMPAIGNS, "unreported", "cancelled", None])
    flow_date = day(rng.randrange(-9, 200))
    return {
        "flow_id": flow_id,
        "campaign_id": campaign_id,
        "flow_date": rng.maybe(flow_date),
        "amount": rng.money(900),
    }


def _generate_experiment_day(rng: _RandomDataGenerator) -> Record:
    arm = rng.choice(
        ["treatment", "treatment", "control", "control", "Control", "holdout", None]
    )
    key_fields = {
        "experiment_id": rng.randrange(14),
        "arm": arm,
        "report_date": rng.maybe(day(rng.randrange(9))),
    }
    return {**key_fields, "spend": rng.money(50), "revenue": rng.money(200)}
