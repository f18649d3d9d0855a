"""Data quality rules and violation handling."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from enum import Enum

log = logging.getLogger(__name__)


class Severity(str, Enum):
    """The action taken when a row violates a rule. Violations are counted at every severity."""

    FAIL = "fail"  # abort the update
    DROP = "drop"  # drop the row
    WARN = "warn"  # keep the row


@dataclass(frozen=True)
class QualityRule:
    """A named SQL predicate that every row should satisfy. A null result counts as a violation."""

    name: str
    severity: Severity
    predicate: str


class OnBreach(str, Enum):
    """How an update handles rows that violate a fail rule."""

    STOP = "stop"  # abort without publishing anything
    STOP_AT_LOAD = "stop-at-load"  # silver publishes the daily loads before the failing one, then aborts
    QUARANTINE = "quarantine"  # quarantine the violating rows and publish the rest


class RuleBreach(Exception):
    """Raised when rows violate a fail rule, aborting the update without publishing them."""

    def __init__(
        self,
        table: str,
        rules: Iterable[str],
        offending_rows: int,
        load_day: date | None = None,
    ):
        self.table = table
        self.rules = sorted(rules)
        self.offending_rows = offending_rows
        self.load_day = load_day
        load_context = f" in the load of {load_day}" if load_day else ""
        super().__init__(
            f"{table}: {offending_rows} row(s){load_context} break {', '.join(self.rules)}"
        )


def run_with_quarantine_fallback(update: Callable[[OnBreach], object]) -> None:
    """Run an update with the STOP policy. On a fail rule violation, log a warning and retry with QUARANTINE.

    This automates the manual recovery procedure for unattended jobs.
    """
    try:
        update(OnBreach.STOP)
    except RuleBreach as error:
        log.warning(
            "Update stopped (%s); restarting with the offending rows quarantined", error
        )
        update(OnBreach.QUARANTINE)
