"""Runs of consecutive late payments, computed in pandas as mergeable partial aggregates."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from creditloom.operators.apply import Record, apply_in_chunks
from creditloom.plans.installments import latest_first_order
from creditloom.sources.schemas import APPLICANT_ID

_RECORD_SCHEMA = "payments bigint, late_runs bigint, longest_late_run bigint, current_late_run bigint, oldest_late_run bigint"


def late_runs(payments: DataFrame) -> DataFrame:
    """Compute each applicant's late-payment run count and longest and current run lengths, across all loans."""
    run_stats = apply_in_chunks(
        payments,
        [APPLICANT_ID],
        measure_runs,
        join_runs,
        _RECORD_SCHEMA,
        latest_first_order(),
    )
    return run_stats.drop("oldest_late_run")


def measure_runs(history: pd.DataFrame) -> Record:
    """Compute run statistics for a chunk of payments sorted newest first. Payments with a null date are not late."""
    is_late = (
        history["days_entry_payment"].to_numpy() > history["days_instalment"].to_numpy()
    )
    run_boundaries = np.concatenate(([-1], np.flatnonzero(~is_late), [len(is_late)]))
    run_lengths = np.diff(run_boundaries) - 1
    return {
        "payments": len(is_late),
        "late_runs": np.count_nonzero(run_lengths),
        "longest_late_run": run_lengths.max(),
        "current_late_run": run_lengths[0],
        "oldest_late_run": run_lengths[-1],
    }


def join_runs(newer: Record, older: Record) -> Record:
    """Merge the run statistics of two adjacent chunks, handling a run that spans the chunk boundary."""
    boundary_run = newer["oldest_late_run"] + older["current_late_run"]
    spans_boundary = newer["oldest_late_run"] > 0 and older["current_late_run"] > 0
    return {
        "payments": newer["payments"] + older["payments"],
        "late_runs": newer["late_runs"] + older["late_runs"] - int(spans_boundary),
        "longest_late_run": max(
            newer["longest_late_run"], older["longest_late_run"], boundary_run
        ),
        "current_late_run": (
            boundary_run
            if newer["current_late_run"] == newer["payments"]
            else newer["current_late_run"]
        ),
        "oldest_late_run": (
            boundary_run
            if older["oldest_late_run"] == older["payments"]
            else older["oldest_late_run"]
        ),
    }
