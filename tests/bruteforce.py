"""Literal, row-at-a-time simulations of the daily jobs, used to check the set-based code.

They follow the job descriptions step by step (one run per arrival day, reduce, upsert,
snapshot) and are only meant for a few hundred rows.
"""

from __future__ import annotations

import datetime as dt

FLOOR = dt.datetime(1990, 1, 1)
END = dt.datetime(9999, 12, 31)


def _nl(v):
    return (0,) if v is None else (1, v)


def winner_key(row, ts, ties):
    return (_nl(row[ts]), *[_nl(row[c]) for c in ties])


def reduce_latest(rows, key, ts, ties):
    """Latest row per key (NULL key one group): greatest time, NULL lowest, then ties."""
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or winner_key(r, ts, ties) > winner_key(best[k], ts, ties):
            best[k] = r
    return best


class Snapshots:
    """Type 2 snapshots: new key opens; strictly greater time closes and reopens."""

    def __init__(self, ts):
        self.ts = ts
        self.versions = []  # dicts with row + valid_from/valid_to/updated_at
        self.open = {}

    def snap(self, state, null_rows):
        for k, r in state.items():
            cur = self.open.get(k)
            if cur is None:
                self._open(k, r)
            elif r[self.ts] is not None and cur["updated_at"] is not None and r[self.ts] > cur["updated_at"]:
                cur["valid_to"] = r[self.ts]
                self._open(k, r)
        for r in null_rows:
            self.versions.append({**r, "updated_at": r[self.ts], "valid_from": r[self.ts], "valid_to": END})

    def _open(self, k, r):
        v = {**r, "updated_at": r[self.ts], "valid_from": r[self.ts], "valid_to": END}
        self.versions.append(v)
        self.open[k] = v


def upsert_replay(rows, key, ts, ties, day):
    """Cumulative reduce + guarded upsert once per arrival day; returns (state rows, versions)."""
    days = sorted({r[day] for r in rows})
    state, nulls = {}, []
    snaps = Snapshots(ts)
    for d in days:
        reduced = reduce_latest([r for r in rows if r[day] <= d], key, ts, ties)
        for k, r in reduced.items():
            if k is None:
                nulls.append(r)
            elif k not in state:
                state[k] = r
            else:
                s = state[k]
                if r[ts] is not None and s[ts] is not None and r[ts] >= s[ts]:
                    state[k] = r
        snaps.snap(state, nulls)
    return list(state.values()) + nulls, snaps.versions


def incremental_replay(rows, key, ts, ties, day):
    """High-water-mark load once per arrival day, replace by key; returns (table, versions)."""
    days = sorted({r[day] for r in rows})
    table, nulls = {}, []
    snaps = Snapshots(ts)
    for i, d in enumerate(days):
        seen = [r for r in rows if r[day] <= d]
        if i > 0:
            times = [r[ts] for r in [*table.values(), *nulls] if r[ts] is not None]
            mark = max(times) if times else FLOOR
            seen = [r for r in seen if r[ts] is not None and r[ts] > mark]
        for k, r in reduce_latest(seen, key, ts, ties).items():
            if k is None:
                nulls.append(r)
            else:
                table[k] = r
        snaps.snap(table, nulls)
    return list(table.values()) + nulls, snaps.versions


def upsert_per_batch(rows, key, ts, ties, day, state=None):
    """Each day's own rows reduced, then upserted under the time guard."""
    state = dict(state or {})
    nulls = []
    for d in sorted({r[day] for r in rows}):
        for k, r in reduce_latest([r for r in rows if r[day] == d], key, ts, ties).items():
            if k is None:
                nulls.append(r)
            elif k not in state:
                state[k] = r
            else:
                s = state[k]
                if r[ts] is not None and s[ts] is not None and r[ts] >= s[ts]:
                    state[k] = r
    return list(state.values()) + nulls
