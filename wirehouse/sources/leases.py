"""Lease-based directory locking for threads and processes that share only a file system.

Writers follow Lamport's bakery algorithm: each creates an empty ticket file numbered higher than
any it sees, then waits until no lower ticket remains. This needs consistent listings but no atomic
operations, so it also works on object stores. Each writer renews its ticket with a heartbeat, and
the ticket of a crashed writer is ignored after `EXPIRY_SECONDS`.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wirehouse import files

EXPIRY_SECONDS = 120.0

_POLL_SECONDS = 0.1
_CHOOSING = "choosing"

_held_leases: dict[tuple[int, str], "Lease"] = {}


class LeaseLostError(RuntimeError):
    """Raised when a lease was not renewed in time and another writer may have acquired it."""


class Lease:
    """A writer's ticket in the lock queue for a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._released = threading.Event()
        self._renewed_at = time.time()
        choosing_marker = files.ManagedFile(spark, folder, _CHOOSING)
        try:
            prefixes = (name.partition("-")[0] for name in self._live_names())
            max_ticket_no = max(
                (int(prefix) for prefix in prefixes if prefix.isdigit()), default=0
            )
            self._ticket = files.ManagedFile(spark, folder, f"{max_ticket_no + 1:018}")
        finally:
            choosing_marker.remove()
        self._renewal = threading.Thread(target=self._keep_fresh, daemon=True)
        self._renewal.start()

    def wait_for_turn(self) -> None:
        """Block until all earlier tickets are released or expired."""
        while any(name.startswith(_CHOOSING) for name in self._live_names()):
            time.sleep(_POLL_SECONDS)
        while any(name < self._ticket.name for name in self._live_names()):
            time.sleep(_POLL_SECONDS)

    def confirm(self) -> None:
        """Raise `LeaseLostError` unless the lease has a safe margin left before it expires."""
        if self._has_lapsed():
            raise LeaseLostError(f"The lease on {self._folder} was not renewed in time")

    def release(self) -> None:
        """Stop renewing the lease and remove its ticket."""
        self._released.set()
        self._renewal.join()
        self._ticket.remove()

    def _has_lapsed(self) -> bool:
        return time.time() - self._renewed_at > EXPIRY_SECONDS / 2

    def _keep_fresh(self) -> None:
        while not self._released.wait(EXPIRY_SECONDS / 10) and not self._has_lapsed():
            started_at = time.time()
            self._ticket.touch()
            self._renewed_at = started_at

    def _live_names(self) -> list[str]:
        mtimes = files.get_modification_times(self._spark, self._folder)
        return [
            name
            for name, mtime in mtimes.items()
            if time.time() - mtime < EXPIRY_SECONDS
        ]


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[Lease]:
    """Hold an exclusive lease on `folder` until the block exits. Reentrant within a thread."""
    lease_key = threading.get_ident(), folder
    if lease_key in _held_leases:
        _held_leases[lease_key].confirm()
        yield _held_leases[lease_key]
        return
    new_lease = _held_leases[lease_key] = Lease(spark, folder)
    try:
        new_lease.wait_for_turn()
        yield new_lease
    finally:
        del _held_leases[lease_key]
        new_lease.release()
