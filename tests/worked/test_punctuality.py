"""Punctuality report and mart tests with hand-computed results.

The synthetic rows cover rates at the 80 and 95 thresholds, ties, revisions, a renamed line and unparseable fields.
"""

from datetime import date

import pytest
from tests.worked.rows import fields

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DAY = date(2025, 1, 6)
TABLES = {
    "ponctualite": [
        ("2024-01", "A", "a", "95", "1"),
        ("2024-01", "A", "a", " 85.0 ", "2"),
        ("2024-01", "B", "b", "80,0", "1"),
        ("2024-01", "C", "c", "95", "3"),
        ("2024-02", "A", "new", "85", "1"),
        ("2024-02", "B", "b", "70", None),
        ("2024-13", "A", "a", "50", "1"),
        (None, None, None, "91.4 %", "1"),
    ],
    "regularite": [
        (1, DAY, "A", 10.0, 9, 9.0),
        (2, DAY, "A", 80.0, 4, 1.0),
        (3, DAY, "B", 80.0, 5, 3.0),
        (4, DAY, "C", 120.0, 6, 3.1),
        (5, DAY, "D", 50.0, 1, 1.0),
        (6, DAY, "D", None, None, None),
    ],
    "lignes": [("A", "Line A")],
}


def test_page_punctuality_filters_by_line_and_returns_latest_valid_month_first(run):
    actual = run("page_punctuality", {"ligne": "A", "page_size": 1}, **TABLES)
    assert fields(
        actual, "position", "date_mois", "nom_ligne", "total", "total_pages"
    ) == [(1, FEBRUARY, "new", 3, 3)]
