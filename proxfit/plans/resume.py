"""Resumable training: the solver state is saved after every iteration and a run restarts from it.

The state is everything the iteration carries between iterations (both points, the momentum
parameter, the curvature estimate, the form of the curvature test) plus that iteration's history
row. It is O(d) numbers, written as a one-row table per iteration under a folder of its own, so a
run stopped at any point (a lost driver, a deadline) continues from its last finished
iteration and produces the same iterates as an uninterrupted run.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from proxfit.plans.solver import SolverState


class StateStore:
    """Solver states of one run under ``root``, one folder per finished iteration."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, state: SolverState) -> None:
        values = state.to_dict()
        entry = values.pop("history")[-1]
        frame = self.spark.createDataFrame([(state.iteration, json.dumps(values), json.dumps(entry))],
                                           "iteration int, state string, entry string")
        frame.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/iteration={state.iteration:09d}")

    def latest(self) -> SolverState | None:
        """The state of the last saved iteration, or None when nothing was saved."""
        try:
            table = self.spark.read.parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        last = table.orderBy("iteration", ascending=False).select("state").first()
        entries = table.orderBy("iteration").select("entry").collect()
        return SolverState.from_dict(json.loads(last["state"]) | {"history": [json.loads(e["entry"]) for e in entries]})
