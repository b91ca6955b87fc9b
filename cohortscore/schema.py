"""Column names, column roles and the schemas of the standard tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

USER_ID = "user_id"
COHORT_DATE = "cohort_recharge_date"
TARGET = "future_recharged"
COHORT_KEY = (USER_ID, COHORT_DATE)

SCORE = "propensity_score"
RANK = "score_rank"
DECILE = "score_decile"
BUCKET = "score_bucket"
MODEL_NAME = "model_name"

USERS = "users"
REPEATERS = "future_rechargers"
RECHARGE_RATE = "recharge_rate"

DATASET = "dataset"
TRAIN, TEST, PREDICT = "train", "test", "predict"

NUMERIC, CATEGORICAL = "numeric", "categorical"

# The columns of a standard training cohort, in file order.
COHORT_SCHEMA = (
    StructType()
    .add(USER_ID, "long")
    .add(COHORT_DATE, "date")
    .add("recharge_amount_on_day", "double")
    .add("recharge_count_on_day", "long")
    .add("wallet_balance_after_recharge", "double")
    .add("days_since_signup", "long")
    .add("lifetime_recharge_count_before_day", "long")
    .add("lifetime_recharge_amount_before_day", "double")
    .add("sessions_last_7d", "long")
    .add("app_launches_last_7d", "long")
    .add("notifications_clicked_last_7d", "long")
    .add("consultations_last_7d", "long")
    .add("paid_consult_minutes_last_7d", "double")
    .add("avg_consult_rating", "double")
    .add("has_used_coupon_on_day", "integer")
    .add("has_done_promo_recharge", "integer")
    .add("is_free_consultation_taken", "integer")
    .add("has_push_enabled", "integer")
    .add("country", "string")
    .add("device_type", "string")
    .add("acquisition_source", "string")
    .add("campaign_group", "string")
    .add("city_tier", "string")
    .add(TARGET, "integer")
)
UNLABELLED_COHORT_SCHEMA = StructType(
    [field for field in COHORT_SCHEMA if field.name != TARGET]
)

RECHARGES_SCHEMA = """
    recharge_id bigint, user_id bigint, paid_at timestamp_ntz, status string, amount decimal(12,2),
    wallet_balance_after decimal(12,2), coupon_code string, is_promo boolean, received_at timestamp_ntz
"""
APP_EVENTS_SCHEMA = """
    event_id bigint, user_id bigint, event_at timestamp_ntz, event_type string, detail string,
    received_at timestamp_ntz
"""
CONSULTATIONS_SCHEMA = """
    consultation_id bigint, user_id bigint, started_at timestamp_ntz, duration_seconds int,
    is_free boolean, rating int, review string
"""
USER_PROFILES_SCHEMA = """
    user_id bigint, updated_at timestamp_ntz, signup_date date, country string, city_tier string,
    device_type string, has_push_enabled boolean, campaign_id bigint
"""
CAMPAIGNS_SCHEMA = """
    campaign_id bigint, campaign_name string, acquisition_source string, campaign_group string
"""
CAMPAIGN_CONTACTS_SCHEMA = """
    contact_id bigint, user_id bigint, cohort_recharge_date date, score_decile int, contacted_at timestamp_ntz,
    channel string, offer string, is_control boolean, received_at timestamp_ntz
"""
SCORE_FEED_SCHEMA = """
    score_id bigint, user_id bigint, cohort_recharge_date date, model_name string,
    propensity_score double, scored_at timestamp_ntz
"""


@dataclass(frozen=True)
class ColumnRoles:
    """Names of a cohort's key, target and score columns."""

    user_id: str = USER_ID
    cohort_date: str = COHORT_DATE
    target: str = TARGET
    score: str = SCORE

    @property
    def keys(self) -> tuple[str, str]:
        return self.user_id, self.cohort_date

    def keys_in(self, df: DataFrame) -> list[str]:
        """Return the key columns (user ID and cohort date) that are present in ``df``."""
        return [name for name in self.keys if name in df.columns]


DEFAULT_ROLES = ColumnRoles()


@dataclass(frozen=True)
class FeatureSet:
    """A cohort's feature columns and their types (numeric or categorical), in schema order."""

    kinds: dict[str, str]

    @classmethod
    def of(
        cls,
        schema: StructType,
        roles: ColumnRoles = DEFAULT_ROLES,
        ignore: Iterable[str] = (),
    ) -> FeatureSet:
        """Build a feature set from ``schema``, excluding the key, target and ``ignore`` columns.

        Numbers and booleans are numeric. Other scalar types, including dates, are categorical.
        """
        excluded_cols = {*roles.keys, roles.target, *ignore}
        return cls(
            {
                field.name: _feature_kind(field)
                for field in schema
                if field.name not in excluded_cols
            }
        )

    @classmethod
    def of_scored(
        cls, schema: StructType, roles: ColumnRoles = DEFAULT_ROLES
    ) -> FeatureSet:
        """Build a feature set for a scored table, also excluding the score and dataset columns."""
        return cls.of(schema, roles, ignore=(DATASET, roles.score))

    @property
    def names(self) -> list[str]:
        return list(self.kinds)

    @property
    def numeric(self) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind == NUMERIC]

    @property
    def categorical(self) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind == CATEGORICAL]


def _feature_kind(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType, NullType)):
        return NUMERIC
    if isinstance(field.dataType, AtomicType):
        return CATEGORICAL
    raise ValueError(
        f"feature {field.name!r} has the nested type {field.dataType.simpleString()}"
    )


STANDARD_FEATURES = FeatureSet.of(COHORT_SCHEMA)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing_cols)}")
