"""Straightforward sequential versions of the timer jobs, for small inputs."""

from __future__ import annotations

from collections import defaultdict


def _by_key(rows, key):
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["seq"]):
        groups[r[key]].append(r)
    return groups


def throttled(rows, key, clock, value, period):
    out = []
    for k, rs in _by_key(rows, key).items():
        total = count = 0
        due = None
        for r in rs:
            if due is not None and r[clock] > due:
                out.append((k, due, total / count))
                due = None
            total += r[value]
            count += 1
            if due is None:
                due = r[clock] + period
        if due is not None:
            out.append((k, due, total / count))
    return sorted(out)


def rises(rows, key, clock, value, period):
    out = []
    for k, rs in _by_key(rows, key).items():
        due, prev = None, None
        for r in rs:
            if due is not None and r[clock] > due:
                out.append((k, due))
                due = None
            if prev is not None:
                if r[value] < prev:
                    due = None
                elif r[value] > prev and due is None:
                    due = r[clock] + period
            prev = r[value]
        if due is not None:
            out.append((k, due))
    return sorted(out)


def reconcile(orders, payments, tol):
    """Sequential one-to-one matching, one waiting row per key (all made-up test rows)."""
    rows = [(k, t, 0, s) for k, s, t in orders] + [(k, t, 1, s) for k, s, t in payments]
    out = []
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)

    def close(w, status):
        _, t, kind, s = w
        out.append((w[0], status, s if kind == 0 else None, s if kind == 1 else None))

    for k, rs in by_key.items():
        w = None
        for r in sorted(rs, key=lambda r: (r[1], r[2], r[3])):
            if w is not None and r[1] - w[1] > tol:
                close(w, "payment_missing" if w[2] == 0 else "order_missing")
                w = None
            if w is None:
                w = r
            elif w[2] != r[2]:
                o, p = (w, r) if w[2] == 0 else (r, w)
                out.append((k, "matched_order_first" if w[2] == 0 else "matched_payment_first", o[3], p[3]))
                w = None
            else:
                close(w, "superseded")
                w = r
        if w is not None:
            close(w, "payment_missing" if w[2] == 0 else "order_missing")
    return sorted(out, key=repr)
