"""Run date and business thresholds shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

PERCENTILE_FIELDS = (
    "recency_percentiles",
    "frequency_percentiles",
    "monetary_percentiles",
)


@dataclass(frozen=True)
class SalesWindow:
    """Sales date range for a run on `day`; `last` is None if there is no upper bound."""

    day: date
    first: date
    last: date | None


@dataclass(frozen=True)
class Settings:
    """Parameters of a scoring run.

    Attributes:
        run_day: reference date for recency. Set it for every production run; the CLI reads it
            from the warehouse's date dimension.
        backdated: whether `run_day` is in the past, in which case later sales are excluded. A run
            for the current date also includes the few future-dated sales.
        period_days: days between scheduled runs, also used as the forecast horizon.
        lookback_days: days of sales history to include.
        active_days: days of inactivity in a category after which a customer is no longer scored there.
        min_orders: minimum number of orders a customer needs in a category to be scored.
        completed_status: order status that identifies a completed sale.
        recency_percentiles, frequency_percentiles, monetary_percentiles: percentile thresholds
            that bucket a category's customers into five labels.
        recency_bands: fixed day thresholds used instead of percentiles in three-level scoring.
        rows_per_file: maximum number of rows per output file.
        snapshot_dir: output directory of the scoring jobs. When set, reports read the runs stored
            there instead of recomputing scores.
        view_schema: schema in the Spark catalog. When set, the snapshots and the dashboard table
            each maintain a view of their current rows there.
    """

    run_day: date = date(2025, 7, 1)
    backdated: bool = False
    period_days: int = 90
    lookback_days: int = 750
    active_days: int = 370
    min_orders: int = 2
    completed_status: int = 4
    recency_percentiles: tuple[float, ...] = (0.02, 0.13, 0.25, 0.5)
    frequency_percentiles: tuple[float, ...] = (0.5, 0.75, 0.87, 0.98)
    monetary_percentiles: tuple[float, ...] = (0.5, 0.75, 0.87, 0.98)
    recency_bands: tuple[int, ...] = (30, 60, 90, 120)
    rows_per_file: int = 4_000_000
    snapshot_dir: str | None = None
    view_schema: str | None = None

    def __post_init__(self) -> None:
        for name in (
            "period_days",
            "lookback_days",
            "active_days",
            "min_orders",
            "rows_per_file",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be positive")
        for name in (*PERCENTILE_FIELDS, "recency_bands"):
            thresholds = list(getattr(self, name))
            if len(thresholds) != 4 or thresholds != sorted(set(thresholds)):
                raise ValueError(
                    f"{name} must be four rising numbers, got {thresholds}"
                )
            if name in PERCENTILE_FIELDS and not (
                thresholds[0] > 0 and thresholds[-1] <= 1
            ):
                raise ValueError(
                    f"{name} must lie above 0 and not above 1, got {thresholds}"
                )

    @property
    def scoring_rules(self) -> dict[str, int | list]:
        """The settings that determine a run's scores, in the format persisted with the run."""
        filter_fields = (
            "lookback_days",
            "active_days",
            "min_orders",
            "completed_status",
        )
        thresholds = {
            name: list(getattr(self, name))
            for name in (*PERCENTILE_FIELDS, "recency_bands")
        }
        return {name: getattr(self, name) for name in filter_fields} | thresholds

    def view(self, table: str) -> str | None:
        """Return the qualified view name for `table`, or None if `view_schema` is not set."""
        return self.view_schema and f"{self.view_schema}.{table}"

    def days_before(self, days: int) -> date:
        """Return the date `days` days before the run day."""
        return self.run_day - timedelta(days=days)

    @property
    def previous_day(self) -> date:
        """The date of the previous scheduled run."""
        return self.days_before(self.period_days)

    @property
    def last_two_days(self) -> tuple[date, date]:
        """The previous and current run dates."""
        return self.previous_day, self.run_day

    def window(self, day: date | None = None, first: date | None = None) -> SalesWindow:
        """Return the sales window for `day` (default: run day) from `first` (default: lookback start)."""
        day = day or self.run_day
        is_past = self.backdated or day < self.run_day
        first = first or day - timedelta(days=self.lookback_days)
        return SalesWindow(day, first, day if is_past else None)


DEFAULT_SETTINGS = Settings()
