"""The command line: ``python -m cohortscore <job> ...``."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from cohortscore.functions.values import column
from cohortscore.model.explanations import explain_scores
from cohortscore.model.learners import PRODUCTION_TREES, QUICK_TREES, BoostedTrees
from cohortscore.model.propensity import load_encoding
from cohortscore.operators.cohorts import DEFAULT_HORIZON, HORIZONS
from cohortscore.operators.splitting import DEFAULT_SEED, stratified_split
from cohortscore.plans import (
    from_deliveries,
    from_logs,
    intake,
    offers,
    publishing,
    scoring,
    training,
    tuning,
)
from cohortscore.plans.experiments import Experiment
from cohortscore.plans.merges import CurrentScores, LabelStore
from cohortscore.plans.promotion import ModelStore
from cohortscore.plans.settings import DEFAULT_TOP_PERCENT
from cohortscore.queries import catalog
from cohortscore.schema import COHORT_DATE, TARGET, USER_ID, ColumnRoles, FeatureSet
from cohortscore.session import build_session
from cohortscore.sources.cohort_files import read_cohort
from cohortscore.sources.deliveries import read_delivery_lines
from cohortscore.sources.storage import checkpoint, write_parquet
from cohortscore.sources.tables import RawLogs, load_table
from cohortscore.streaming.attribution import ContactAttributionStream
from cohortscore.streaming.features import CurrentProfileStream, EngagementStream
from cohortscore.streaming.payments import DailyCohortStream, RepeatLabelStream
from cohortscore.streaming.scores import BucketVolumeStream, ScoringStream

Job = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 50

# The streaming jobs that need nothing but their folders.
SIMPLE_STREAMS = {
    "cohorts": DailyCohortStream,
    "labels": RepeatLabelStream,
    "engagement": EngagementStream,
    "volumes": BucketVolumeStream,
    "credits": ContactAttributionStream,
}

# The days that some of the ready-made analyses take.
QUERY_DATE_PARAMS = ("training_day", "scoring_day", "observed_through")


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    options.job(build_session(), options)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a model, export the audiences and publish the report, as a settings file says."""
    training.run_training(spark, options.config).show(vertical=True)


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Search tree depth and learning rate on a training cohort, and save the best model."""
    split = stratified_split(
        checkpoint(_read_input(spark, options)), roles=_get_column_roles(options)
    )
    tuning.tune_trees(
        split,
        options.model,
        base=_build_learner(options),
        roles=_get_column_roles(options),
    ).show()


def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Fit a model for each new week, log the run, and promote the model if it beats the serving one."""
    store = ModelStore(spark, options.store)
    store.retrain(
        _read_input(spark, options),
        _build_learner(options),
        options.horizon,
        _get_column_roles(options),
    )
    print(store.serving_path())


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a cohort with a saved model and write it best first."""
    scoring.score_cohort(
        spark,
        options.model,
        options.input,
        options.output,
        _get_column_roles(options),
        options.multiline,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Score every cohort day that has no finished output folder yet."""
    paths = options.model, options.input, options.output
    days = scoring.score_pending_days(
        spark, *paths, options.max_days, _get_column_roles(options), options.multiline
    )
    print(f"Scored {len(days)} days")


def _explain(spark: SparkSession, options: Namespace) -> None:
    """Write each row's score with the contribution of every feature, as Parquet."""
    cohort = _read_input(spark, options, load_encoding(spark, options.model).features)
    write_parquet(
        explain_scores(spark, options.model, cohort, _get_column_roles(options)),
        options.output,
    )


def _cohort(spark: SparkSession, options: Namespace) -> None:
    """Build one day's cohort file from the raw logs; with a horizon it gets a target."""
    logs = RawLogs.load(spark, options.logs)
    if options.horizon is None:
        from_logs.write_prediction_file(logs, options.day, options.output)
    elif options.observed_through is None:
        raise SystemExit(
            "a cohort with a target needs --observed-through, the last complete day of the logs"
        )
    else:
        from_logs.write_training_file(
            logs, options.day, options.observed_through, options.output, options.horizon
        )


def _audience(spark: SparkSession, options: Namespace) -> None:
    """Train on one day of the raw logs, score a later day and export its audiences."""
    logs = RawLogs.load(spark, options.logs)
    days = (options.training_day, options.scoring_day)
    learner = QUICK_TREES if options.quick else PRODUCTION_TREES
    settings = options.horizon, options.top_percent, learner, options.observed_through
    print(
        *from_logs.build_audience(logs, *days, options.output, *settings).values(),
        sep="\n",
    )


def _deliveries(spark: SparkSession, options: Namespace) -> None:
    """From a folder of delivered CSV files to one ranked audience per prediction file."""
    settings = options.top_percent, _build_learner(options), _get_column_roles(options)
    from_deliveries.audiences_from_deliveries(
        read_delivery_lines(spark, options.input), options.output, *settings
    )


def _experiment(spark: SparkSession, options: Namespace) -> None:
    """Choose each new day's audience and control group from a Parquet feed of scores."""
    settings = (
        options.model_name,
        options.top_percent,
        options.horizon,
        options.control_share,
        options.seed,
    )
    Experiment(spark, options.store, *settings).plan(spark.read.parquet(options.input))


def _uplift(spark: SparkSession, options: Namespace) -> None:
    """Report what past campaigns added, measured against their control groups."""
    logs = (
        load_table(spark, options.logs, name)
        for name in ("campaign_contacts", "recharges")
    )
    offers.report_uplift(
        *logs, options.output, options.observed_through, options.horizon
    ).show(MAX_DISPLAY_ROWS)


def _offers(spark: SparkSession, options: Namespace) -> None:
    """Learn each offer's effect from past campaigns, and list the users of one day that it is best for."""
    logs = RawLogs.load(spark, options.logs)
    contacts = load_table(spark, options.logs, "campaign_contacts")
    offers.choose_offers(logs, contacts, options.day, options.output, options.horizon)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append a folder of delivered CSV files to a typed table, quarantining bad lines."""
    intake.load_deliveries(
        read_delivery_lines(spark, options.input), options.output, options.quarantine
    )


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Keep one sound row per user and day, quarantine the rest and show the violations per day."""
    roles = _get_column_roles(options)
    cohort = _read_input(spark, options)
    if roles.target not in cohort.columns:
        print(f"There is no column {roles.target}, so no target is checked")
    summary = intake.clean_cohort(cohort, options.output, options.quarantine, roles)
    summary.orderBy(column(roles.cohort_date).desc()).show(MAX_DISPLAY_ROWS)


def _waves(spark: SparkSession, options: Namespace) -> None:
    """Export each day of a scored cohort as a first and a second campaign wave."""
    publishing.export_campaign_waves(
        _read_input(spark, options), options.output, roles=_get_column_roles(options)
    )


def _merge_scores(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet batch of score deliveries into the stored current scores."""
    CurrentScores(spark, options.store).apply(
        spark.read.parquet(options.input), options.batch_name
    )


def _refresh_labels(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet batch of payment attempts into the stored labels, and close finished windows."""
    store = LabelStore(spark, options.store, options.horizon)
    print(
        f"Changed {store.refresh(spark.read.parquet(options.input), options.observed_through).count()} labels"
    )


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from a landing folder of Parquet files; resumes where it stopped."""

    def needed(name: str) -> str:
        if getattr(options, name) is None:
            raise SystemExit(f"following {options.table} needs --{name}")
        return getattr(options, name)

    if options.table == "scores":
        job = ScoringStream(spark, options.store, needed("model"))
    elif options.table == "profiles":
        job = CurrentProfileStream(
            spark, options.store, spark.read.parquet(needed("campaigns"))
        )
    else:
        job = SIMPLE_STREAMS[options.table](spark, options.store)
    job.start(options.landing, options.every, options.max_files).awaitTermination()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the analysis report of a table that is already scored."""
    builders = publishing.get_report_builders(
        _read_input(spark, options),
        options.model_name,
        roles=_get_column_roles(options),
    )
    publishing.publish_report(spark, builders, options.output, options.format)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made analysis of the standard tables, and show it or write it as Parquet."""
    analysis = catalog()[options.name]
    days = {name: day for name in QUERY_DATE_PARAMS if (day := getattr(options, name))}
    if unused := days.keys() - signature(analysis).parameters:
        raise SystemExit(f"{options.name} takes no {_format_flag(min(unused))}")
    result = analysis(spark, options.data, **days)
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _get_column_roles(options: Namespace) -> ColumnRoles:
    return ColumnRoles(options.id_column, options.date_column, options.target_column)


def _read_input(
    spark: SparkSession, options: Namespace, features: FeatureSet | None = None
) -> DataFrame:
    return read_cohort(
        spark, options.input, features, _get_column_roles(options), options.multiline
    )


def _build_learner(options: Namespace) -> BoostedTrees:
    return replace(PRODUCTION_TREES, trees=options.trees)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortscore", description="Repeat-payment propensity scoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    # The options that several jobs share.
    shared = {
        "id_column": {"default": USER_ID},
        "date_column": {"default": COHORT_DATE},
        "target_column": {"default": TARGET},
        "multiline": {
            "action": "store_true",
            "help": "allow line breaks inside quoted CSV values",
        },
        "trees": {"type": int, "default": PRODUCTION_TREES.trees},
        "horizon": {"type": int, "choices": HORIZONS, "default": DEFAULT_HORIZON},
        "top_percent": {"type": float, "default": DEFAULT_TOP_PERCENT},
        "observed_through": {
            "type": date.fromisoformat,
            "help": "the last complete day of the logs",
        },
    }
    roles = "id_column", "date_column", "target_column"
    cohort_file = *roles, "multiline"

    def command(
        job: Job, *paths: str, takes: Sequence[str] = (), days: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(_format_flag(path), required=True, metavar="PATH")
        for day in days:
            options.add_argument(
                _format_flag(day), required=True, type=date.fromisoformat
            )
        for option in takes:
            options.add_argument(_format_flag(option), **shared[option])
        return options

    command(_train, "config")
    command(_tune, "input", "model", takes=[*cohort_file, "trees"])
    command(_retrain, "input", "store", takes=[*cohort_file, "trees", "horizon"])
    command(_score, "model", "input", "output", takes=cohort_file)
    command(_explain, "model", "input", "output", takes=cohort_file)

    backfill = command(_backfill, "model", "input", "output", takes=cohort_file)
    backfill.add_argument(
        "--max-days", type=int, help="leave further days to a later run"
    )

    cohort = command(
        _cohort, "logs", "output", takes=["observed_through"], days=["day"]
    )
    cohort.add_argument("--horizon", type=int, choices=HORIZONS)

    both_days = "training_day", "scoring_day"
    audience = command(
        _audience,
        "logs",
        "output",
        takes=["horizon", "top_percent", "observed_through"],
        days=both_days,
    )
    audience.add_argument(
        "--quick",
        action="store_true",
        help="fit a small model instead of the production one",
    )

    command(_load, "input", "output", "quarantine")
    command(_deliveries, "input", "output", takes=[*roles, "top_percent", "trees"])
    command(_clean, "input", "output", "quarantine", takes=cohort_file)
    command(_waves, "input", "output", takes=cohort_file)

    experiment = command(
        _experiment, "input", "store", takes=["top_percent", "horizon"]
    )
    experiment.add_argument("--model-name", required=True)
    experiment.add_argument(
        "--control-share", type=float, default=Experiment.control_share
    )
    experiment.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command(_uplift, "logs", "output", takes=["horizon"], days=["observed_through"])
    command(_offers, "logs", "output", takes=["horizon"], days=["day"])

    merge_scores = command(_merge_scores, "input", "store")
    merge_scores.add_argument(
        "--batch-name", required=True, help="the name of the batch's quarantine folder"
    )

    command(
        _refresh_labels, "input", "store", takes=["horizon"], days=["observed_through"]
    )

    follow = command(_follow, "landing", "store")
    follow.add_argument("table", choices=[*SIMPLE_STREAMS, "profiles", "scores"])
    follow.add_argument(
        "--every", help='such as "1 hour"; without it the job catches up and stops'
    )
    follow.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    follow.add_argument(
        "--campaigns", metavar="PATH", help="the campaigns table, for profiles"
    )
    follow.add_argument("--model", metavar="PATH", help="the saved model, for scores")

    report = command(_report, "input", "output", takes=cohort_file)
    report.add_argument("--model-name", default="stored")
    report.add_argument(
        "--format", choices=publishing.REPORT_WRITERS, default="parquet"
    )

    query = command(_query, "data")
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument("--output", metavar="PATH")
    query.add_argument(
        "--rows",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="how many rows to show without --output",
    )
    for day in QUERY_DATE_PARAMS:
        query.add_argument(
            _format_flag(day),
            type=date.fromisoformat,
            help="for the analyses that depend on this day",
        )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {analysis.__doc__}" for name, analysis in catalog().items()
    )
    return parser
