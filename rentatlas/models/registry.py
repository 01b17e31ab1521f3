"""Model registry that keeps the served rent model up to date as monthly data arrives.

The registry is an append-only log next to the saved models. Its last event identifies the served version,
so a promotion or a rollback is one atomic write, and an interrupted review resumes at the next month.
"""

import math
from dataclasses import dataclass
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentatlas.frames import create_small_dataframe
from rentatlas.models.dataset import LAST_TRAINING_YEAR, materialise_dataset
from rentatlas.models.regressors import (
    LINEAR,
    NothingToLearn,
    RentModel,
    fit_model,
    get_default_regressors,
)
from rentatlas.models.split import DEFAULT_SEED
from rentatlas.operators.sampling import hash_uniform
from rentatlas.schemas import DOUBLE, INT, LONG, TEXT, record
from rentatlas.storage.scratch import scratch_folder
from rentatlas.storage.table import StoredTable


@dataclass(frozen=True)
class RefreshPolicy:
    """Settings for detecting model degradation and for training and evaluating a challenger.

    A month with fewer than ``min_rows`` scored rows is evaluated together with the next. Models train on all history
    unless ``training_months`` limits them to the latest months, which adapts to market drift faster.
    """

    model_type: str = LINEAR
    tolerance: float = 0.10
    min_rows: int = 30
    training_months: int | None = None
    holdout_share: float = 0.3
    seed: int = DEFAULT_SEED


# The baseline RMSE is the median over this many reviews, so one month of bad data cannot skew it.
_BASELINE_REVIEW_WINDOW = 3


class Event(NamedTuple):
    """A registry log entry recording the decision for a month and the version served from then on.

    ``action`` is ``deployed``, ``kept``, ``carried_forward``, ``challenger_rejected``, ``promoted`` or
    ``rolled_back``. ``expected_rmse`` is the baseline: the median of the latest ``reachable_rmse`` values. Low-error
    months lower it. It rises only after months in which retraining also failed to reduce the error.
    """

    event_no: int
    year: int
    month: int
    action: str
    version: int
    previous_version: int | None
    expected_rmse: float | None
    model_path: str
    month_rows: int | None = None
    month_rmse: float | None = None
    champion_rmse: float | None = None
    challenger_rmse: float | None = None
    reachable_rmse: float | None = None

    def followed_by(self, year: int, month: int, action: str, **metrics) -> "Event":
        """Return the next event, leaving the served version unchanged."""
        serving_state = (
            self.version,
            self.previous_version,
            self.expected_rmse,
            self.model_path,
        )
        return Event(self.event_no + 1, year, month, action, *serving_state, **metrics)


_EVENT_SCHEMA = record(
    event_no=INT,
    year=INT,
    month=INT,
    action=TEXT,
    version=INT,
    previous_version=INT,
    expected_rmse=DOUBLE,
    model_path=TEXT,
    month_rows=LONG,
    month_rmse=DOUBLE,
    champion_rmse=DOUBLE,
    challenger_rmse=DOUBLE,
    reachable_rmse=DOUBLE,
)


def _get_year_month(dated: Event | Row) -> tuple[int, int]:
    return dated.year, dated.month


def _is_after(year_month: tuple[int, int]) -> Column:
    """Match rows after ``year_month``. Out-of-range months such as 0 and 13 are compared numerically like any other."""
    return (F.col("year") > year_month[0]) | (
        (F.col("year") == year_month[0]) & (F.col("month") > year_month[1])
    )


def _get_last_evaluated_month(history: list[Event]) -> tuple[int, int]:
    evaluated = (
        event
        for event in history
        if event.month_rows and event.action != "carried_forward"
    )
    return max(map(_get_year_month, [history[0], *evaluated]))


def _compute_pooled_rmse(
    monthly_metrics: list[Row], version: str
) -> tuple[int, float | None]:
    """Return the total row count and the RMSE pooled across months for a model version."""
    metrics = [
        row for row in monthly_metrics if row.model_type == version and row.test_rows
    ]
    num_rows = sum(row.test_rows for row in metrics)
    return num_rows, (
        math.sqrt(sum(row.test_rows * row.rmse**2 for row in metrics) / num_rows)
        if num_rows
        else None
    )


def _with_expected_rmse(event: Event, history: list[Event]) -> Event:
    rmse_values = [
        entry.reachable_rmse
        for entry in [*history, event]
        if entry.reachable_rmse is not None
    ]
    return event._replace(
        expected_rmse=(
            median_low(rmse_values[-_BASELINE_REVIEW_WINDOW:]) if rmse_values else None
        )
    )


def _get_previous_version_event(history: list[Event]) -> Event:
    return next(
        event
        for event in reversed(history)
        if event.version == history[-1].previous_version
    )


def _make_rollback_event(event: Event, history: list[Event]) -> Event:
    previous_event = _get_previous_version_event(history)
    serving_state = {
        name: getattr(previous_event, name)
        for name in ("version", "previous_version", "model_path")
    }
    return event._replace(action="rolled_back", **serving_state)
