"""Run tracking: record each run in the ledger and emit a JSON line for each step event."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from stridelake.datasets import SCHEMAS
from stridelake.runs.step_log import PIPELINE_STEP
from stridelake.session import create_dataframe, run_concurrently
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def print_line(line: str) -> None:
    print(line, flush=True)


class TrackedRun:
    """Context manager that times a run's steps and records its final status, even on failure.

    The first exception aborts the run. It is saved in `error` and the ledger, then suppressed.
    Step events are passed to `emit` immediately and written to the `step_log` table on exit.
    """

    def __init__(self, warehouse: Warehouse, emit: Callable[[str], None] = print_line):
        self.run_id = str(uuid.uuid4())
        self.error: BaseException | None = None
        self._warehouse = warehouse
        self._emit = emit
        self._started_at = datetime.now(timezone.utc)
        self._lines: list[tuple] = []

    @property
    def exit_code(self) -> int:
        return 0 if self.error is None else 1

    def __enter__(self) -> "TrackedRun":
        self._add(
            "run_ledger", [(self.run_id, self._started_at, None, "running", None)]
        )
        self._event(PIPELINE_STEP, "started")
        return self

    def __exit__(self, error_type, error, traceback) -> bool:
        self.error = error
        if error is None:
            status, summary = "success", None
            self._event(PIPELINE_STEP, status)
        else:
            status = "failure"
            summary = f"{error_type.__name__}: {error}"
            log.error("Run %s failed: %s", self.run_id, summary)
        ledger_row = (
            self.run_id,
            self._started_at,
            datetime.now(timezone.utc),
            status,
            summary,
        )
        run_concurrently(
            self._warehouse.spark,
            lambda: self._add("run_ledger", [ledger_row]),
            lambda: self._add("step_log", self._lines),
        )
        # Interrupts are recorded too, but must propagate to stop the process.
        return isinstance(error, Exception)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        self._event(name, "started")
        start_time, status = time.monotonic(), "failure"
        try:
            yield
            status = "success"
        finally:
            self._event(
                name, status, duration_ms=round(1000 * (time.monotonic() - start_time))
            )

    def _event(self, step: str, status: str, **extra_fields: int) -> None:
        line = json.dumps(
            {"run_id": self.run_id, "step": step, "status": status, **extra_fields}
        )
        self._lines.append((time.time_ns(), datetime.now(timezone.utc), line))
        self._emit(line)

    def _add(self, table_name: str, rows: list[tuple]) -> None:
        df = create_dataframe(self._warehouse.spark, rows, SCHEMAS[table_name])
        self._warehouse[table_name].add(df.coalesce(1))
