"""Load and validate the training job's settings file."""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass, fields, replace
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from cohortscore.functions.scores import DEFAULT_BANDS, ScoreBands, percent_to_fraction
from cohortscore.model.learners import PRODUCTION_TREES, BoostedTrees
from cohortscore.operators.splitting import DEFAULT_SEED, DEFAULT_TEST_SIZE
from cohortscore.plans.publishing import REPORT_WRITERS
from cohortscore.schema import DEFAULT_ROLES, ColumnRoles
from cohortscore.sources.storage import read_text

DEFAULT_TOP_PERCENT = 10

# Allowed keys for each section of a settings file.
_SECTION_KEYS = {
    "paths": ["train_file", "predict_file", "output_dir", "model_dir"],
    "columns": [field.name for field in fields(ColumnRoles)],
    "model": [
        "test_size",
        "random_state",
        "top_percent_export",
        "score_buckets",
        "max_training_rows",
    ],
    "learner": [field.name for field in fields(BoostedTrees)],
    "report": ["format"],
    "csv": ["multiline"],
}


@dataclass(frozen=True)
class TrainingSettings:
    train_file: str
    predict_file: str
    output_dir: str
    model_dir: str
    roles: ColumnRoles = DEFAULT_ROLES
    test_size: float = DEFAULT_TEST_SIZE
    seed: int = DEFAULT_SEED
    top_percent: float = DEFAULT_TOP_PERCENT
    bands: ScoreBands = DEFAULT_BANDS
    learner: BoostedTrees = PRODUCTION_TREES
    report_format: str = "parquet"
    max_training_rows: int | None = None
    multiline: bool = False

    def __post_init__(self) -> None:
        # Fail fast on typos, since these settings are not used until after training.
        percent_to_fraction(self.top_percent)
        if self.report_format not in REPORT_WRITERS:
            raise ValueError(
                f"the report format must be one of {list(REPORT_WRITERS)}, not {self.report_format!r}"
            )

    @property
    def model_path(self) -> str:
        return f"{self.model_dir}/propensity_model"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainingSettings:
        """Read a YAML or JSON settings file. Relative paths are resolved against the file's directory."""
        config = _parse_settings(read_text(spark, path), path)
        paths, columns, model, learner, report, csv = (
            _get_section(config, name) for name in _SECTION_KEYS
        )
        missing_keys = [key for key in _SECTION_KEYS["paths"] if key not in paths]
        if missing_keys:
            raise ValueError(f"{path} lacks the paths: {', '.join(missing_keys)}")
        seed = model.get("random_state", DEFAULT_SEED)
        return cls(
            *(
                _resolve_path(str(paths[key]), posixpath.dirname(path))
                for key in _SECTION_KEYS["paths"]
            ),
            roles=ColumnRoles(**columns),
            test_size=model.get("test_size", DEFAULT_TEST_SIZE),
            seed=seed,
            top_percent=model.get("top_percent_export", DEFAULT_TOP_PERCENT),
            bands=(
                _parse_bands(model["score_buckets"])
                if "score_buckets" in model
                else DEFAULT_BANDS
            ),
            learner=replace(PRODUCTION_TREES, **{"seed": seed, **learner}),
            report_format=report.get("format", "parquet"),
            max_training_rows=model.get("max_training_rows"),
            multiline=csv.get("multiline", False),
        )


def _parse_settings(text: str, path: str) -> dict:
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML settings need PyYAML; a .json settings file works without it"
        ) from error
    return yaml.safe_load(text) or {}


def _get_section(config: dict, name: str) -> dict:
    section = config.get(name) or {}
    unknown_keys = [str(key) for key in section if key not in _SECTION_KEYS[name]]
    if unknown_keys:
        raise ValueError(
            f"unknown settings under {name}: {', '.join(unknown_keys)}; known are {', '.join(_SECTION_KEYS[name])}"
        )
    return section


def _resolve_path(path: str, base_dir: str) -> str:
    return path if urlparse(path).scheme else posixpath.join(base_dir, path)


def _parse_bands(ranges: list[list[float]]) -> ScoreBands:
    sorted_ranges = sorted(ranges)
    if not sorted_ranges or any(
        lower[1] != upper[0] for lower, upper in pairwise(sorted_ranges)
    ):
        raise ValueError(
            f"score buckets must follow one another without gaps, unlike {ranges}"
        )
    return ScoreBands(
        (float(sorted_ranges[0][0]), *(float(high) for _, high in sorted_ranges))
    )
