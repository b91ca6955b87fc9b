"""Small synthetic versions of the standard tables for edge-case testing.

They cover infinities, NaN, scores on band boundaries, frequent ties, duplicate rows and keys, a skewed
user with a third of all rows, feature values unseen in training, and timestamps on either side of midnight.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortscore.schema import COHORT_SCHEMA

SKEWED_USER_ID = 1

# The last two sort differently by code point than by UTF-16 code unit.
UNICODE_FORMS = [
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{GLOWING STAR}",
]
CATEGORIES = [
    "a",
    "A",
    "a ",
    "",
    "unknown",
    "Other",
    'say "hi", ok',
    "it's \\ ${x}",
    *UNICODE_FORMS,
]
EDGE_CASE_SCORES = [
    None,
    nan,
    inf,
    -inf,
    -0.1,
    0.0,
    0.07,
    0.2,
    0.29,
    0.4,
    0.5,
    0.5,
    0.5,
    0.6,
    0.8,
    1.0,
    1.00001,
    1.1,
    7.0,
]
EVENT_TYPES = [
    "session_start",
    "app_launch",
    "notification_click",
    "screen_view",
    "App_Launch",
    "app_launch ",
    None,
]

_MOMENT = pa.timestamp("us")
_MONEY = pa.decimal128(12, 2)
_TYPES = {
    **{field.name: field.type for field in to_arrow_schema(COHORT_SCHEMA)},
    **dict.fromkeys(
        ["recharge_id", "event_id", "consultation_id", "score_id", "campaign_id"],
        pa.int64(),
    ),
    **dict.fromkeys(
        ["paid_at", "received_at", "event_at", "started_at", "updated_at", "scored_at"],
        _MOMENT,
    ),
    **dict.fromkeys(["amount", "wallet_balance_after"], _MONEY),
    **dict.fromkeys(["is_promo", "is_free", "is_control"], pa.bool_()),
    **dict.fromkeys(["duration_seconds", "rating", "score_decile"], pa.int32()),
    "contact_id": pa.int64(),
    "contacted_at": _MOMENT,
    "signup_date": pa.date32(),
    "propensity_score": pa.float64(),
}


class _RowFactory(random.Random):
    """Random row generator with one method per table, each taking a row index and returning a row."""

    def user(self) -> int:
        return SKEWED_USER_ID if self.random() < 1 / 3 else self.randint(2, 25)

    def day(self) -> date:
        edge_case_dates = [
            date(2026, 1, 27),
            date(2026, 1, 31),
            date(2026, 2, 15),
            date(2026, 2, 21),
            date(2026, 2, 28),
        ]
        return (
            self.choice(edge_case_dates)
            if self.random() < 0.4
            else date(2026, 1, 10) + timedelta(self.randint(0, 52))
        )

    def moment(self) -> datetime:
        midnight = datetime.combine(self.day(), datetime.min.time())
        return midnight + self.choice(
            [timedelta(0), timedelta(hours=12), timedelta(days=1, microseconds=-1)]
        )

    def score(self) -> float | None:
        return self.choice(EDGE_CASE_SCORES) if self.random() < 0.5 else self.random()

    def category(self) -> str | None:
        return self.choice([*CATEGORIES, None])

    def money(self) -> Decimal | None:
        return self.choice(
            [
                None,
                Decimal("0.00"),
                Decimal("-45.10"),
                Decimal("0.10"),
                Decimal("9999999999.99"),
            ]
        )

    def cohort_row(self) -> dict:
        generators_by_type = {
            "double": lambda: self.choice(
                [None, nan, inf, -inf, 0.0, -0.0] + [self.uniform(-9, 900)] * 6
            ),
            "bigint": lambda: self.choice([None, 0, 0, 1, 2, 3, 40]),
            "int": lambda: self.choice([None, 0, 1]),
            "string": self.category,
            "date": lambda: date(2025, 10, 6)
            + timedelta(self.choice([0, 0, 1, 7, 8, 14, 22])),
        }
        row = {
            field.name: generators_by_type[field.dataType.simpleString()]()
            for field in COHORT_SCHEMA
        }
        target = self.choice([0, 0, 0, 0, 1, 1, 1, None, -1, 2])
        return {
            **row,
            "user_id": self.user(),
            "paid_consult_minutes_last_7d": 0.1,
            "future_recharged": target,
        }

    def train_cohort(self, _: int) -> dict:
        return {
            **self.cohort_row(),
            "avg_consult_rating": self.choice([None, nan]),
            "city_tier": None,
        }

    def predict_cohort(self, _: int) -> dict:
        row = {
            "crm_note": self.category(),
            **self.cohort_row(),
            "country": self.choice(["new", "a", None]),
        }
        return {
            name: value for name, value in row.items() if name != "future_recharged"
        }

    def scored_cohort(self, _: int) -> dict:
        dataset = self.choice(
            [
                "train",
                "train",
                "test",
                "test",
                "test",
                "predict",
                "predict",
                "predict",
                "Test",
            ]
        )
        return {
            **self.cohort_row(),
            "dataset": dataset,
            "propensity_score": self.score(),
        }

    def score_feed(self, index: int) -> dict:
        return {
            "score_id": index,
            "user_id": self.user(),
            "cohort_recharge_date": self.choice(
                [self.day(), date(2026, 1, 27), date(2025, 10, 6)]
            ),
            "model_name": self.choice(["amber", "amber", "Amber", "birch"]),
            "propensity_score": self.score(),
            "scored_at": datetime(2026, 3, self.randint(1, 4), 2),
        }

    def recharges(self, index: int) -> dict:
        paid_at = self.moment()
        return {
            "recharge_id": index,
            "user_id": self.user(),
            "paid_at": paid_at,
            "status": self.choice(["success"] * 5 + ["failed", "Success"]),
            "amount": self.money(),
            "wallet_balance_after": self.money(),
            "coupon_code": self.choice([None, "", "", " ", "SAVE"]),
            "is_promo": self.choice([None, False, False, False, True]),
            "received_at": paid_at + timedelta(days=self.choice([0, 0, 1, 12])),
        }

    def app_events(self, index: int) -> dict:
        event_at = self.moment()
        delay = self.choice(
            [
                timedelta(0),
                timedelta(hours=-5),
                timedelta(hours=72),
                timedelta(3, microseconds=1),
            ]
        )
        return {
            "event_id": index,
            "user_id": None if self.random() < 0.1 else self.user(),
            "event_at": None if self.random() < 0.1 else event_at,
            "event_type": self.choice(EVENT_TYPES),
            "detail": None,
            "received_at": event_at + delay,
        }

    def consultations(self, index: int) -> dict:
        return {
            "consultation_id": index,
            "user_id": self.user(),
            "started_at": self.moment(),
            "duration_seconds": self.choice([None, 0, 61, 2**31 - 1]),
            "is_free": self.choice([None, False, False, True]),
            "rating": self.choice([None, 1, 4, 5]),
            "review": None,
        }

    def user_profiles(self, index: int) -> dict:
        return {
            "user_id": self.choice(
                [self.user(), self.randint(30, 90), self.randint(30, 90)]
            ),
            "updated_at": datetime.combine(self.day(), datetime.min.time())
            + timedelta(microseconds=index),
            "signup_date": self.choice([None, self.day()]),
            "country": self.category(),
            "city_tier": self.category(),
            "device_type": self.category(),
            "has_push_enabled": self.choice([None, False, True]),
            "campaign_id": self.choice([None, -1, 0, 0, 1, 2, 3]),
        }

    def campaign_contacts(self, index: int) -> dict:
        contacted_at = self.moment()
        return {
            "contact_id": index,
            "user_id": self.user(),
            "cohort_recharge_date": self.day(),
            "score_decile": self.choice([None, 1, 2, 10]),
            "contacted_at": contacted_at,
            "channel": self.choice([None, "push", "Push", "unknown", "all"]),
            "offer": self.choice([None, "", "coupon", "50% off/now"]),
            "is_control": self.choice([None, False, False, True]),
            "received_at": contacted_at + timedelta(days=self.choice([0, 0, 1, 12])),
        }

    def campaigns(self, index: int) -> dict:
        return {
            "campaign_id": index,
            "campaign_name": "x",
            "acquisition_source": self.category(),
            "campaign_group": None if index == 1 else self.category(),
        }


TABLES = (
    "train_cohort",
    "predict_cohort",
    "scored_cohort",
    "score_feed",
    "recharges",
    "app_events",
    "consultations",
    "user_profiles",
    "campaigns",
    "campaign_contacts",
)


def write_tables(output_dir: Path, rows: int, seed: int = 1) -> str:
    """Write each table with ``rows`` distinct rows, plus duplicates, and return the output directory."""
    factory = _RowFactory(seed)
    for name in TABLES:
        make_row = getattr(factory, name)
        records = [make_row(index) for index in range(rows)]
        if name != "campaigns":
            records += records[: rows // 10] + records[:1] * (rows // 5)
        factory.shuffle(records)
        column_types = (
            {**_TYPES, "has_push_enabled": pa.bool_()}
            if name == "user_profiles"
            else _TYPES
        )
        schema = pa.schema(
            [(column, column_types.get(column, pa.string())) for column in make_row(0)]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
