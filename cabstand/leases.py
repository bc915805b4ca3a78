"""Exclusive table write leases across threads, processes and machines, using only the file system.

A writer creates a uniquely named lock directory before checking for other locks. Of two concurrent writers, at least
one therefore sees the other, backs off and retries. A heartbeat renews the lock while its writer is alive, so the lock
of a killed writer expires and is ignored from then on. A lock is only ever removed by its owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from random import uniform
from threading import Event, RLock, Thread
from time import sleep, time

from cabstand.storage import Location, OwnFolder

# Session config keys and defaults for the lease duration and the acquisition timeout. All writers of a table must use
# the same lease duration.
TERM_SETTING = "spark.cabstand.lease.termSeconds"
TERM_SECONDS = 60
PATIENCE_SETTING = "spark.cabstand.lease.patienceSeconds"
PATIENCE_SECONDS = 6 * 3600

_CLAIMS = "_writers"
_SIGN_OF_LIFE = "alive"
_LONGEST_PAUSE_SECONDS = 2


class WriteConflict(RuntimeError):
    """Raised when acquiring a lease times out, or when it expires and another writer may have acquired it."""


class Lease:
    """An exclusive write lease on ``table_dir``. ``held`` is reentrant for the thread that holds the lease."""

    def __init__(self, table_dir: Location):
        self._folder = table_dir
        self._term = float(table_dir.spark.conf.get(TERM_SETTING, None) or TERM_SECONDS)
        self._patience = float(
            table_dir.spark.conf.get(PATIENCE_SETTING, None) or PATIENCE_SECONDS
        )
        self._holder = RLock()
        self._valid_until: float | None = None

    @contextmanager
    def held(self) -> Iterator[None]:
        """Acquire the lease, waiting for other writers, and hold it for the duration of the ``with`` block."""
        with self._holder:
            if self._valid_until is not None:
                yield
                return
            lock_dir, stop_event = self._claim(), Event()
            heartbeat_thread = Thread(
                target=self._renew_until, args=(lock_dir, stop_event), daemon=True
            )
            heartbeat_thread.start()
            try:
                yield
                self.confirm()
            finally:
                stop_event.set()
                heartbeat_thread.join()
                self._valid_until = None
                lock_dir.remove()

    def confirm(self) -> None:
        """Raise ``WriteConflict`` if this writer has stalled long enough that others may consider it dead."""
        if time() > self._valid_until:
            raise WriteConflict(
                f"the lease on {self._folder.path} has lapsed; run the job again"
            )

    def _claim(self) -> OwnFolder:
        deadline = time() + self._patience
        backoff_seconds = 0.05
        while True:
            lock_dir = OwnFolder.make(self._folder / _CLAIMS, "writer")
            created_at = time()
            (lock_dir / _SIGN_OF_LIFE).write_bytes(b"")
            if not self._has_rival(lock_dir):
                self._extend_from(created_at)
                return lock_dir
            lock_dir.remove()
            if time() > deadline:
                raise WriteConflict(
                    f"another job has been writing to {self._folder.path} for {self._patience:g} s"
                )
            sleep(uniform(0, backoff_seconds))
            backoff_seconds = min(1.3 * backoff_seconds, _LONGEST_PAUSE_SECONDS)

    def _has_rival(self, lock_dir: OwnFolder) -> bool:
        """Return whether another writer has an unexpired lock.

        Lock ages are measured against this writer's own heartbeat, so they depend only on the storage system's clock.
        """
        locks_root = self._folder / _CLAIMS
        expiry_cutoff_millis = (
            lock_dir / _SIGN_OF_LIFE
        ).modified_millis() - 1000 * self._term
        other_heartbeats = (
            locks_root / name / _SIGN_OF_LIFE
            for name in locks_root.names()
            if not lock_dir.path.endswith(name)
        )
        return any(
            (heartbeat.modified_millis() or 0) > expiry_cutoff_millis
            for heartbeat in other_heartbeats
        )

    def _renew_until(self, lock_dir: OwnFolder, stop_event: Event) -> None:
        while not stop_event.wait(self._term / 8):
            heartbeat_time = time()
            (lock_dir / _SIGN_OF_LIFE).write_bytes(b"", replace=True)
            if time() > self._valid_until:
                return
            self._extend_from(heartbeat_time)

    def _extend_from(self, heartbeat_time: float) -> None:
        # Expire the lease locally well before another writer could acquire it.
        self._valid_until = heartbeat_time + 0.75 * self._term
