"""Per-key stateful processors for the live detection jobs.

Each processor is a function for ``applyInPandasWithState``: Spark groups a
micro-batch by key, hands each key's new rows and its state to the function
as pandas frames (Arrow batches), and stores the returned state in its state
store. Times travel as epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

FAIL = "fail"

ALERT_SCHEMA = "user_id long, first_us long, last_us long"


def _rows(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [f for f in frames if len(f)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def previous_failure_alerts(within_us: int):
    """Alerts for a failure right after a failure of the same user, in arrival order.

    State: the user's last event (type and time). New rows are taken in
    ``seq`` order, so batches must arrive in ``seq`` order, as a log does.
    """

    def process(key, frames, state):
        rows = _rows(frames)
        if rows.empty:
            return
        rows = rows.sort_values("seq", kind="stable")
        types = rows["event_type"].tolist()
        times = rows["event_us"].tolist()
        if state.exists:
            last_type, last_us = state.get
        else:
            last_type, last_us = None, None
        firsts, lasts = [], []
        for kind, t in zip(types, times):
            if kind == FAIL and last_type == FAIL and t < last_us + within_us:
                firsts.append(last_us)
                lasts.append(t)
            last_type, last_us = kind, t
        state.update((last_type, int(last_us)))
        if firsts:
            yield pd.DataFrame({"user_id": [key[0]] * len(firsts), "first_us": firsts, "last_us": lasts})

    return process
