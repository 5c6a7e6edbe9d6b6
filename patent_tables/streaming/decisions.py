"""What arriving captures change about a patent, kept as state per key."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

# The values of a capture that decide its patent, in the order in which captures are compared.
SEEN = ["fetched_at", "capture_id", "attempt", "outcome"]
# Stands for a missing number, which comes first in every order.
LEAST = -(2**63)
# Where the page to store lies, and the first and last parsed batch that was read.
PAGE = ["capture_id", "parsed_in", "row_id", "first_batch", "last_batch"]


def decide(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState, max_attempts: int
) -> Iterator[pd.DataFrame]:
    """What newly parsed captures change about one patent.

    The state keeps the latest capture seen and the form the stream has stored.
    A good page is stored as soon as one arrives, so pages of earlier
    micro-batches are never needed again.
    """
    latest, stored = None, ""
    if state.exists:
        *latest, stored = state.get
        latest = tuple(latest)
    good, batches = None, set()
    for part in parts:
        rows = list(part[SEEN].itertuples(index=False, name=None))
        ok = [(*row[:2], batch, row_id) for row, batch, row_id in zip(rows, part["batch_id"], part["row_id"]) if row[3] == "ok"]
        good = min(ok + [good] if good else ok, default=None)
        latest = max(rows + [latest] if latest else rows)
        batches.update(part["batch_id"])
    attempt, outcome = latest[2:]
    change = None
    if stored != "patent":
        if good:
            change = stored = "patent"
        elif outcome == "not_found" and attempt == max_attempts:
            change = None if stored else "tombstone"
            stored = "tombstone"
        elif stored:
            change, stored = "retract", ""
    state.update((*latest, stored))
    _, capture_id, parsed_in, row_id = good or (0, 0, 0, 0)
    found = (key[0], change, capture_id, parsed_in, row_id, min(batches), max(batches))
    yield pd.DataFrame([found], columns=["publication_number", "kind", *PAGE])
