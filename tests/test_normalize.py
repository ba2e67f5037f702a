"""Normal form of place names: compatibility form, case folding, single spaces.

The names are made up for the test.
"""

from __future__ import annotations

from barogram.operators.normalize import normal_form


def test_normal_form():
    assert normal_form("  Port  Ellen ") == "port ellen"
    assert normal_form("ZÜRICH") == normal_form("zürich")
    assert normal_form("Straße") == "strasse"
    assert normal_form("ＡＢ") == "ab"
    assert normal_form("") == ""
    assert normal_form(None) is None
