"""Helpers that several test modules share."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 snapshots")
    return root


def plain(v):
    """A value in a form both engines agree on, for order-insensitive comparison."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return str({k: plain(x) for k, x in v.asDict().items()})
    if isinstance(v, (list, tuple)):
        return str([plain(x) for x in v])
    if isinstance(v, dict):
        return str({k: plain(x) for k, x in v.items()})
    return v


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(plain(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
