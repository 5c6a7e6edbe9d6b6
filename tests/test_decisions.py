"""Keyed state of the ingest stream: any split of the captures ends the same way."""

import random

import pandas as pd

from patent_tables.streaming.decisions import LEAST, SEEN, decide


class State:
    """Keeps one key's values between calls, as the state store does."""

    exists = False

    def update(self, values):
        self.exists, self.get = True, values


def _rule(rows):
    """What all captures together say, in any order of arrival."""
    if any(r[3] == "ok" for r in rows):
        return "patent"
    return "tombstone" if max(rows)[2:] == (3, "not_found") else None


def test_any_split_and_order_gives_the_same_kind():
    draw = random.Random(5)
    for _ in range(300):
        outcomes = ["not_found", "fetch_error"] + ["ok"] * draw.randint(0, 1)
        rows = [(draw.choice([LEAST, 1, 2, 3]), i, draw.choice([2, 3]), draw.choice(outcomes)) for i in range(draw.randint(1, 8))]
        draw.shuffle(rows)
        state, kind, seen, start = State(), None, [], 0
        while start < len(rows):
            end = start + draw.randint(1, 3)
            new = pd.DataFrame(rows[start:end], columns=SEEN).assign(batch_id=start, row_id=range(len(rows[start:end])))
            # The rows of a key may come in several parts.
            (change,) = pd.concat(decide(("US1",), iter([new[:1], new[1:]] if len(new) > 1 else [new]), state, 3)).to_dict("records")
            seen += rows[start:end]
            if change["kind"]:
                assert change["kind"] != kind and kind != "patent"
                kind = None if change["kind"] == "retract" else change["kind"]
            if change["kind"] == "patent":
                best = min(r for r in rows[start:end] if r[3] == "ok")
                assert (change["capture_id"], change["parsed_in"]) == (best[1], start)
                assert rows[start + change["row_id"]] == best
            assert kind == _rule(seen)
            assert change["first_batch"] == change["last_batch"] == start
            start = end
