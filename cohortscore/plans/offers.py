"""Jobs that measure the uplift of past campaigns and select the next best offer for each user."""

from __future__ import annotations

from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscore.functions.frames import throughout
from cohortscore.functions.values import constant_array, flag
from cohortscore.model.learners import Learner, LogisticRegression
from cohortscore.model.propensity import PropensityModel, TrainingSet
from cohortscore.operators.cohorts import DEFAULT_HORIZON
from cohortscore.operators.log_features import CohortDateRange, build_cohort
from cohortscore.operators.uplift import (
    IS_CONTROL,
    OFFER,
    compute_member_outcomes,
    build_uplift_report,
)
from cohortscore.plans.publishing import publish_lists
from cohortscore.schema import (
    CATEGORICAL,
    COHORT_DATE,
    COHORT_KEY,
    STANDARD_FEATURES,
    TARGET,
    USER_ID,
    FeatureSet,
)
from cohortscore.sources.storage import checkpoint, write_parquet
from cohortscore.sources.tables import RawLogs, small_table

# An offer's effect is small relative to that of user history. Trees shrink it to zero; a linear model preserves it.
OFFER_LEARNER = LogisticRegression(l2_penalty=0.002)

# Limits fan-out: every user is scored once per offer, and every offer gets a contact list.
MAX_OFFERS = 1000

# An offer's treatment effect may differ for users with a zero in one of these features.
EFFECT_MODIFIERS = (
    "lifetime_recharge_count_before_day",
    "has_used_coupon_on_day",
    "has_push_enabled",
)

_FEATURE_CROSSES = {
    f"{role}_by_{name}": (role, name)
    for role in ("assigned", "sent")
    for name in EFFECT_MODIFIERS
}
_FEATURES = FeatureSet(
    STANDARD_FEATURES.kinds | dict.fromkeys(_FEATURE_CROSSES, CATEGORICAL)
)
_CHOICES_SCHEMA = """
    user_id bigint, cohort_recharge_date date, offer string, baseline_score double, offer_score double,
    uplift double, is_best boolean
"""


def report_uplift(
    contacts: DataFrame,
    recharges: DataFrame,
    path: str,
    observed_through: date,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Write and return the uplift report for members whose target window has closed, overwriting the previous one."""
    report = build_uplift_report(
        compute_member_outcomes(contacts, recharges, observed_through, horizon)
    )
    write_parquet(report, path)
    return contacts.sparkSession.read.parquet(path)


def choose_offers(
    logs: RawLogs,
    contacts: DataFrame,
    day: date,
    output_dir: str,
    horizon: int = DEFAULT_HORIZON,
    learner: Learner = OFFER_LEARNER,
    max_offers: int = MAX_OFFERS,
) -> DataFrame:
    """Estimate each offer's uplift for each user who paid on ``day``, and export users grouped by their best offer.

    A single model learns the repeat rate of past members from their features and treatment, then
    scores each user untreated and under every offer that has had a control group. No payment after
    ``day`` is used. The model and the ``offer=<name>`` contact lists are written to ``output_dir``.
    """
    spark = contacts.sparkSession
    cohorts = checkpoint(build_cohort(logs, CohortDateRange(last=day)))
    outcomes = compute_member_outcomes(contacts, logs.recharges, day, horizon).filter(
        F.isnotnull(OFFER)
    )
    members = checkpoint(cohorts.join(outcomes, list(COHORT_KEY)))
    tested_offers = (
        members.groupBy(OFFER)
        .agg((F.min(IS_CONTROL) != F.max(IS_CONTROL)).alias("both"))
        .filter("both")
    )
    offers = sorted(row[OFFER] for row in tested_offers.take(max_offers + 1))
    if len(offers) > max_offers:
        raise ValueError(
            f"there are more than {max_offers} offers; group them, or raise max_offers"
        )

    choices = small_table(spark, [], _CHOICES_SCHEMA)
    if offers:
        train_df = build_offer_features(
            members,
            assigned=F.col(OFFER),
            sent=F.when(~F.col(IS_CONTROL), F.col(OFFER)),
        )
        model = TrainingSet(train_df, _FEATURES, [TARGET]).fit(learner, balanced=False)
        model.save(spark, f"{output_dir}/offer_model")
        choices = checkpoint(
            _compare_offers(model, cohorts.filter(F.col(COHORT_DATE) == day), offers)
        )
    best_offers = (
        choices.filter("is_best").drop("is_best").orderBy(F.desc("uplift"), USER_ID)
    )
    lists = {
        f"{OFFER}={quote(offer, safe='')}": best_offers.filter(
            F.col(OFFER) == offer
        ).drop(OFFER)
        for offer in offers
    }
    publish_lists(lists, output_dir, like=best_offers.drop(OFFER))
    return choices


def build_offer_features(
    cohort: DataFrame, assigned: Column, sent: Column
) -> DataFrame:
    """Log-scale numeric features and cross the assigned and sent offers (null for none) with each effect modifier.

    Only the holdout is randomized, not offer assignment. Controlling for the assigned offer separates
    selection bias from the treatment effect of sending it.
    """
    offers = {"assigned": assigned, "sent": sent}
    crossed = {
        cross: F.concat_ws(":", flag(F.col(name) > 0), offers[role])
        for cross, (role, name) in _FEATURE_CROSSES.items()
    }
    scaled = {
        name: F.signum(name) * F.log1p(F.abs(name))
        for name in STANDARD_FEATURES.numeric
    }
    return cohort.withColumns(crossed | scaled)


def _compare_offers(
    model: PropensityModel, cohort: DataFrame, offers: list[str]
) -> DataFrame:
    variants = cohort.withColumn(OFFER, F.explode(constant_array([None, *offers])))
    scored = model.score(
        build_offer_features(variants, assigned=F.lit(None), sent=F.col(OFFER)),
        "offer_score",
    )
    # The no-offer baseline (null) sorts first on ties, so an offer is selected only if its uplift is positive.
    ranking_window = Window.partitionBy(USER_ID).orderBy(
        F.desc("offer_score"), F.asc_nulls_first(OFFER)
    )
    baseline = F.max(F.when(F.isnull(OFFER), F.col("offer_score"))).over(
        throughout(ranking_window)
    )
    uplift_df = scored.select(
        *COHORT_KEY,
        OFFER,
        baseline.alias("baseline_score"),
        "offer_score",
        (F.col("offer_score") - baseline).alias("uplift"),
        (F.row_number().over(ranking_window) == 1).alias("is_best"),
    )
    return uplift_df.filter(F.isnotnull(OFFER))
