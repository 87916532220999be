"""File-based lease that prevents concurrent runs on the same tables, even across applications."""

import random
import threading
import time
import uuid
from types import TracebackType

from docledger.sources.filesystem import FileSystem

_CLAIM_PREFIX = "claim-"


class TablesBusyError(RuntimeError):
    """Raised when another run holds the lease, or this run's lease has expired."""


class RunLease:
    """Context manager that provides mutual exclusion between runs.

    Each run writes a claim file and then checks for other claims. If two runs start simultaneously,
    at least one sees the other and backs off, so the lease needs no atomic rename and works on
    object stores. The holder renews its claim periodically; a killed run's claim is ignored once
    it has expired.
    """

    def __init__(
        self, fs: FileSystem, lease_dir: str, wait_seconds: float, expiry_seconds: float
    ) -> None:
        self._files = fs
        self._folder = lease_dir
        self._wait_seconds = wait_seconds
        self._expiry_seconds = expiry_seconds
        self._claim = f"{lease_dir}/{_CLAIM_PREFIX}{uuid.uuid4().hex}"
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewed_at = 0.0

    def __enter__(self) -> "RunLease":
        deadline = time.monotonic() + self._wait_seconds
        while not self._try_claim():
            if time.monotonic() >= deadline:
                raise TablesBusyError(f"another run has a claim in {self._folder}")
            time.sleep(random.uniform(0.2, 2))
        self._renewer.start()
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._released.set()
        self._renewer.join()
        self._files.remove_file(self._claim)

    def confirm(self) -> None:
        """Raise if the claim could not be renewed in time, since another run may have started."""
        if self._has_expired():
            raise TablesBusyError(f"the claim {self._claim} has expired")

    def _has_expired(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._expiry_seconds

    def _renew(self) -> None:
        started_at = time.monotonic()
        self._files.touch(self._claim)
        self._renewed_at = started_at

    def _keep_renewing(self) -> None:
        while (
            not self._released.wait(self._expiry_seconds / 5)
            and not self._has_expired()
        ):
            self._renew()

    def _try_claim(self) -> bool:
        self._renew()
        claim_mtimes = self._files.entries(self._folder, _CLAIM_PREFIX)
        now = claim_mtimes.pop(self._claim.rpartition("/")[2])
        if any(now - mtime < self._expiry_seconds for mtime in claim_mtimes.values()):
            self._files.remove_file(self._claim)
            return False
        return True
