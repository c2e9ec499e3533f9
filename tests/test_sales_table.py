"""The clean sales table against the same rules in plain Python, and its laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salescope.plans import slides
from salescope.sources.exports import parse_exports


def order(values):
    """Compares like the rule: NULL lowest, text by code point (Python's own order)."""
    return [(v is not None, v if v is not None else 0) for v in values]


def test_both_decks_side_by_side(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = slides.deck_clean_comparison(spark, folder).collect()
    raw = {tuple(r)[:5]: r.text for r in slides.deck_slide_texts(spark, folder).collect()}
    assert {tuple(r)[:5]: r.raw_text for r in got if r.raw_text is not None} == {k: t for k, t in raw.items() if t is not None}
    assert any(r.changed for r in got) and all(r.changed == (r.raw_text != r.clean_text) for r in got)
