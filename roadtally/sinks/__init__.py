"""Output sinks. No sink overwrites or deletes data written by an earlier run."""

from typing import NamedTuple


class LoadId(NamedTuple):
    """Idempotency key for one batch of rows, used by sinks to detect a replayed load.

    `writer` is a stream's id or a batch load's name; `number` increases with each load from that writer.
    """

    writer: str
    number: int = 0
