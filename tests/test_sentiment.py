"""Lexicon scoring, negation, thresholds and the rule-based scorer."""

from __future__ import annotations

import pytest
from tidewater.operators import summary as SUM

LEXICON = [("good", 2.0), ("fix", 1.0), ("bad", -2.5), ("crash", -1.5)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double")


def test_report_has_a_section_for_labels(spark):
    rows = [("r", "positive"), ("r", "neutral"), (None, "neutral"), ("s", None)]
    report = SUM.report_tables(spark.createDataFrame(rows, "repo_name string, sentiment string")).collect()
    assert sorted((r.section, r.key or "", r.value) for r in report) == [
        ("column", "repo_name", 1), ("column", "sentiment", 2), ("commits_count", "", 0), ("rows", "", 4),
        ("sentiment", "neutral", 2), ("sentiment", "positive", 1), ("top_repos", "r", 2), ("top_repos", "s", 1)]
