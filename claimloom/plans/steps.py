"""Run named steps in a single transaction."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from claimloom.session import run_concurrently
from claimloom.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

Step = Callable[[Transaction], object]

# Steps in a phase run concurrently, so a step must not read or write a table that another writes.
Phase = Mapping[str, Step]


class StepFailedError(RuntimeError):
    """Raised when a step fails, in which case the job commits nothing."""

    def __init__(self, step: str):
        super().__init__(f"step '{step}' failed; nothing was committed")
        self.step = step


def run_phases(warehouse: Warehouse, phases: Sequence[Phase]) -> None:
    """Run the phases in order in one transaction, rolling back on the first failure."""
    with warehouse.transaction() as tx:
        run_within(tx, phases)


def run_within(tx: Transaction, phases: Sequence[Phase]) -> None:
    """Run the phases in order within an existing transaction."""
    for phase in phases:
        run_concurrently(
            tx.spark, *(partial(_run_step, tx, *step) for step in phase.items())
        )


def _run_step(tx: Transaction, name: str, step_fn: Step) -> None:
    log.info("step '%s' started", name)
    start_time = time.monotonic()
    try:
        step_fn(tx)
    except Exception as error:
        log.error("step '%s' failed", name)
        raise StepFailedError(name) from error
    log.info("step '%s' finished in %.1f s", name, time.monotonic() - start_time)
