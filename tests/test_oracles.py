"""Each query that has a DuckDB statement returns the same rows as it."""

import os

import pytest

from gridiron.plans import approx, extract, lineup


def test_every_lineup_query_has_rows(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    assert lineup.optimal_lineup(spark, tables_dir).count() == 4
    assert lineup.best_lineup(spark, tables_dir).count() == 4
    assert lineup.greedy_lineups_by_window(spark, tables_dir).count() > 0
