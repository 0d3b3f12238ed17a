"""Track the completed stages of a long-running job so that a restart can skip them."""

import logging
from collections.abc import Callable

from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FINISHED = "finished"


class ResumableRun:
    """A job run that resumes the previous run if it is incomplete and has the same input signature."""

    def __init__(self, warehouse: Warehouse, job: str, signature: str):
        self._folder = warehouse.folder
        runs = self._folder.glob(f"_runs/{job}/*")
        if (
            runs
            and runs[-1].endswith(f"-{signature}")
            and not self._folder.exists(f"{runs[-1]}/{_FINISHED}")
        ):
            self._run = runs[-1]
        else:
            self._run = f"_runs/{job}/{len(runs) + 1:06d}-{signature}"
            self._folder.publish_text(f"{self._run}/started", "")

    def stage(self, name: str, action: Callable[[], object]) -> None:
        """Execute ``action`` unless this run has already completed the stage."""
        if self._folder.exists(f"{self._run}/{name}"):
            log.info("stage %s is already done", name)
            return
        action()
        self._folder.publish_text(f"{self._run}/{name}", "")

    def finish(self) -> None:
        self._folder.publish_text(f"{self._run}/{_FINISHED}", "")
