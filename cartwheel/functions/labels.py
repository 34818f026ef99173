"""Behaviour codes and labels.

Codes are matched byte for byte: ``PV`` or `` cart`` are unknown codes.  Logic
always runs on codes; labels are for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import BEHAVIOR_LABELS, CODES, SEGMENT_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_for(code: Column | str, labels: dict[str, str] = BEHAVIOR_LABELS) -> Column:
    """Display label of a code; unknown or null codes give null."""
    c = _col(code)
    expr = None
    for key, label in labels.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr


def is_known(code: Column | str, codes: tuple[str, ...] = CODES) -> Column:
    """True when the code is exactly one of the known codes (null stays null)."""
    return _col(code).isin(*codes)


def segment_label(segment: Column | str) -> Column:
    """Display label of an RFM segment code."""
    return label_for(segment, SEGMENT_LABELS)


def step_table_rows(codes: tuple[str, ...] = CODES) -> list[tuple[int, str, str]]:
    """(step_no, code, label) for each funnel step, in order."""
    return [(i + 1, code, BEHAVIOR_LABELS.get(code)) for i, code in enumerate(codes)]
