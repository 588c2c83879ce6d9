"""Run all four pipeline stages from one configuration, resuming after an interrupted run.

A stage invalidates its completion marker before writing any output, and writes a new one only after all its
tables are complete. The marker stores a fingerprint of the stage's input files, settings and upstream run
ids. A stage is skipped only if that fingerprint is unchanged.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tickline.config import BadSettings, Settings
from tickline.parallel import run_concurrently
from tickline.plans.ingest import ingest, open_delivery
from tickline.plans.sequences import build_events, enrich_events, pack_sequences
from tickline.sources.exports import Delivery, ExportFile, find_exports
from tickline.sources.files import Files
from tickline.sources.lake import MissingInputs
from tickline.sources.reports import Metrics
from tickline.sources.tables import DATASETS, DATE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job, its output tables and its dependencies: settings, CSV datasets and upstream stages."""

    job: Callable[..., Metrics]
    outputs: Callable[[Settings], list[str]]
    settings: tuple[str, ...]
    datasets: tuple[str, ...] = ()
    after: tuple[str, ...] = ()

    def own_settings(self, settings: Settings) -> dict[str, Any]:
        return {name: getattr(settings, name) for name in self.settings}


STAGES = {
    "ingest": Stage(
        ingest,
        lambda s: list(map(s.lake_path, DATASETS)),
        ("fill_word", "decimal_ticks"),
        DATASETS,
    ),
    "events": Stage(
        build_events,
        lambda s: [s.events_path],
        ("decimal_ticks", "event_files"),
        (DATE,),
    ),
    "features": Stage(
        enrich_events,
        lambda s: [s.enriched_path],
        ("minutes_per_tick", "decimal_ticks", "enriched_files"),
        after=("events",),
    ),
    "pack": Stage(
        pack_sequences,
        lambda s: [s.sequences_path],
        ("max_length", "sequence_files"),
        after=("ingest", "features"),
    ),
}


def run_stages(
    spark: SparkSession,
    settings: Settings,
    stages: Sequence[str] = tuple(STAGES),
    force: bool = False,
) -> dict[str, Metrics]:
    """Run the named stages and return the data quality metrics for each.

    The lake and event tables are independent, so they are built concurrently from a single parse of the input.
    Stages whose stored output is up to date are skipped unless `force` is set.
    """
    if unknown := sorted(set(stages) - set(STAGES)):
        raise BadSettings(f"Unknown stages: {', '.join(unknown)}")
    selected = [name for name in STAGES if name in stages]
    markers = _StageMarkers(spark, settings)
    delivery = open_delivery(
        spark, settings, _check_inputs(spark, settings, selected, markers)
    )

    def run_selected(*names: str) -> dict[str, Metrics]:
        return {
            name: _run_stage(spark, name, delivery, markers, force)
            for name in names
            if name in selected
        }

    lake_metrics, event_metrics = run_concurrently(
        spark,
        partial(run_selected, "ingest"),
        partial(run_selected, "events", "features"),
    )
    return lake_metrics | event_metrics | run_selected("pack")


@dataclass(frozen=True)
class _StageMarkers:
    spark: SparkSession
    settings: Settings

    def read(self, name: str) -> dict | None:
        """Return a stage's marker if the stage has finished and its output tables are still complete, else None."""
        marker = Files(self.spark).read_json(self._path(name))
        outputs = STAGES[name].outputs(self.settings)
        if not marker or marker["outputs"] != outputs:
            return None
        return (
            marker
            if all(
                self.settings.storage.is_complete(self.spark, path) for path in outputs
            )
            else None
        )

    def write(self, name: str, marker: dict | None) -> None:
        Files(self.spark).write_json(self._path(name), marker)

    def _path(self, name: str) -> str:
        return self.settings.lake_path(f"_stages/{name}.json")


def _run_stage(
    spark: SparkSession,
    name: str,
    delivery: Delivery,
    markers: _StageMarkers,
    force: bool,
) -> Metrics:
    stage, settings = STAGES[name], markers.settings
    fingerprint = _compute_input_fingerprint(stage, settings, delivery.files, markers)
    marker = markers.read(name)
    if marker and marker["made_from"] == fingerprint and not force:
        log.info("%s is up to date: %s", name, marker["checks"])
        return marker["checks"]
    markers.write(name, None)
    metrics = (
        stage.job(spark, settings, delivery)
        if stage.datasets
        else stage.job(spark, settings)
    )
    marker = {
        "run": uuid.uuid4().hex,
        "made_from": fingerprint,
        "settings": stage.own_settings(settings),
        "outputs": stage.outputs(settings),
        "checks": metrics,
    }
    markers.write(name, marker)
    return metrics


def _check_inputs(
    spark: SparkSession, settings: Settings, selected: list[str], markers: _StageMarkers
) -> list[ExportFile]:
    """Validate the selected stages' inputs and return their CSV files. Raises one error listing all failures."""
    datasets = [
        dataset
        for dataset in DATASETS
        if any(dataset in STAGES[name].datasets for name in selected)
    ]
    errors, exports = [], []
    try:
        settings.require(*(["raw_dir"] if datasets else []), "lake_dir")
    except BadSettings as exc:
        errors.append(str(exc))
    if datasets and settings.raw_dir:
        try:
            exports = find_exports(spark, settings.raw_dir, datasets)
        except MissingInputs as exc:
            errors.append(str(exc))
    if settings.lake_dir:
        errors += _find_upstream_errors(selected, markers)
    if errors:
        raise MissingInputs("; ".join(errors))
    return exports


def _find_upstream_errors(selected: list[str], markers: _StageMarkers) -> list[str]:
    """Return errors for unselected upstream stages that are unfinished or ran with conflicting shared settings."""
    unfinished, errors = set(), []
    for name, upstream in (
        (name, upstream)
        for name in selected
        for upstream in STAGES[name].after
        if upstream not in selected
    ):
        if not (marker := markers.read(upstream)):
            unfinished.add(upstream)
            continue
        errors += [
            f"{name} has {setting}={value}, but {upstream} ran with {marker['settings'][setting]}"
            for setting, value in STAGES[name].own_settings(markers.settings).items()
            if marker["settings"].get(setting, value) != value
        ]
    return (
        [f"Stages that must finish first: {', '.join(sorted(unfinished))}"]
        if unfinished
        else []
    ) + errors


def _compute_input_fingerprint(
    stage: Stage, settings: Settings, exports: list[ExportFile], markers: _StageMarkers
) -> str:
    inputs = [
        [file for file in exports if file.dataset in stage.datasets],
        [repr(settings.storage), stage.own_settings(settings)],
        [markers.read(name)["run"] for name in stage.after],
    ]
    return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()
