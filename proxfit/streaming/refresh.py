"""Refreshing a model as late and new rows arrive.

Examples keep arriving after the fact: 3% of rows are ingested days after they are observed.
A model is first fitted on a snapshot of the rows known at a cutoff and saved; when more rows
have arrived it is refitted on every row, starting from the saved snapshot model, which is
already close to the new optimum and so takes few iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from proxfit.functions.losses import Loss
from proxfit.functions.penalties import Penalty
from proxfit.operators.passes import Pass
from proxfit.plans.solver import FitResult, fit
from proxfit.sources.examples import training_snapshot, training_table
from proxfit.sources.models import save_model
from proxfit.sources.storage import stable_copy


@dataclass
class Refreshed:
    result: FitResult
    snapshot_result: FitResult
    snapshot_rows: int
    all_rows: int


def refresh_model(
    examples: DataFrame,
    target: str,
    cutoff: str,
    loss: Loss,
    penalty: Penalty,
    options: dict,
    model_table: str,
    model_id: str,
) -> Refreshed:
    """Fit on the snapshot at ``cutoff``, save that model, then refit on all rows from it."""
    spark = examples.sparkSession
    snap = stable_copy(training_snapshot(examples, cutoff, target).drop("ingested_at"))
    try:
        snapshot_rows = snap.count()
        if snapshot_rows == 0:
            raise ValueError(f"no training rows were ingested by {cutoff}")
        first = fit(Pass(snap, "dense", 9), loss, penalty, **options)
    finally:
        snap.unpersist()
    save_model(spark, model_table, model_id, first.weights)
    rows = training_table(examples, target)
    try:
        data = Pass(rows, "dense", 9)
        second = fit(data, loss, penalty, initial_weights=first.weights, **options)
    finally:
        rows.unpersist()
    return Refreshed(second, first, int(snapshot_rows), int(second.n_rows))
