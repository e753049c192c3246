"""Sequential pipeline runner that stops at the first failure and can resume from a named step."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from skyledger.errors import StepFailed
from skyledger.functions.times import resolve_run_time
from skyledger.sources.journal import Journal

logger = logging.getLogger(__name__)

# Maps each step name, in execution order, to a callable that runs it and returns a row count.
Steps = dict[str, Callable[[], int]]


@dataclass(frozen=True)
class StepResult:
    """Result of one step. ``outcome`` is 'ok', 'failed', or 'skipped' if an earlier step failed."""

    step: str
    outcome: str
    rows: int | None = None
    detail: str | None = None


def run_steps(
    steps: Steps, log: Journal, start_at: str | None = None
) -> list[StepResult]:
    """Run the steps starting at ``start_at`` and record their results as one entry in ``log``.

    StepFailed is returned as a failed result. Any other exception is recorded and re-raised.
    """
    step_names = list(steps)
    if start_at is not None:
        if start_at not in steps:
            raise ValueError(
                f"unknown step {start_at!r}; the steps are {', '.join(step_names)}"
            )
        step_names = step_names[step_names.index(start_at) :]
    started_at = resolve_run_time()
    results = {name: StepResult(name, "skipped") for name in step_names}
    try:
        for name in step_names:
            results[name] = StepResult(name, "ok", steps[name]())
            logger.info("%s: ok, %d rows", name, results[name].rows)
    except StepFailed as failure:
        results[name] = StepResult(name, "failed", failure.rows, str(failure))
        logger.warning("%s: %s; rows in its table: %s", name, failure, failure.rows)
    except Exception as error:
        results[name] = StepResult(name, "failed", detail=repr(error))
        raise
    finally:
        log.add(
            {
                "started_at": started_at.isoformat(),
                "steps": [*map(asdict, results.values())],
            }
        )
    return list(results.values())


def get_failed_step(results: list[StepResult]) -> str | None:
    """Return the name of the failed step, or None if no step failed."""
    return next((result.step for result in results if result.outcome == "failed"), None)
