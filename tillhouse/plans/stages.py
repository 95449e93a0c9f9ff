"""Runs a fixed list of stages, retrying failed steps and skipping completed ones."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target

from tillhouse.sources.folders import Folder

log = logging.getLogger(__name__)

Step = Callable[[], object]


class StageFailed(RuntimeError):
    """Raised when one or more steps exhaust their retries. Downstream stages are not started."""


def run_stages(
    stages: Sequence[Mapping[str, Step]],
    progress: Folder,
    retries: int,
    retry_seconds: float,
) -> None:
    """Run the stages sequentially and the steps within each stage concurrently.

    Steps must be idempotent. Each completed step gets a marker in `progress` and is skipped on reruns.
    """

    def run_step(name: str, step: Step) -> None:
        _run_with_retries(name, step, retries, retry_seconds)
        progress.write_note(name, {})
        log.info("finished %s", name)

    for stage in stages:
        with ThreadPoolExecutor(len(stage)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(progress.spark)(run_step), name, step
                )
                for name, step in stage.items()
                if progress.read_note(name) is None
            }
        errors = {
            name: error
            for name, future in futures.items()
            if (error := future.exception())
        }
        if errors:
            raise StageFailed(f"gave up on {', '.join(errors)}") from next(
                iter(errors.values())
            )


def _run_with_retries(
    name: str, step: Step, retries: int, retry_seconds: float
) -> None:
    for attempt in range(retries):
        try:
            step()
            return
        except Exception:
            log.warning(
                "attempt %d at %s failed; trying again",
                attempt + 1,
                name,
                exc_info=True,
            )
            time.sleep(retry_seconds)
    step()
