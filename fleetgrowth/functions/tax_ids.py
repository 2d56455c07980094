"""Cleaning company tax ids (14-digit text with leading zeros).

Three cleanings are in use, each a plain Column expression that stays inside
whole-stage code generation:

* ``digits_only``: every character other than ASCII 0-9 removed;
* ``padded_tax_id``: those digits left-padded with ``0`` to 14 characters, or
  cut to the first 14 when longer, so the result is 14 characters or NULL;
* ``strip_punctuation``: only ``.``, ``/`` and ``-`` removed, everything else
  kept, the form some CRM joins use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_ID_WIDTH = 14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of ``c`` in order; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def padded_tax_id(c: Column | str, width: int = TAX_ID_WIDTH) -> Column:
    """Digits of ``c`` left-padded with zeros to ``width``, cut to ``width`` when longer."""
    return F.lpad(digits_only(c), width, "0")


def strip_punctuation(c: Column | str) -> Column:
    """``c`` without the characters ``.``, ``/`` and ``-``."""
    return F.translate(_col(c), "./-", "")
