"""The race results, standings and dominance jobs against their check SQL."""

from __future__ import annotations

import pytest
from paddock.plans import audit

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("job,keys,ascending", [
    (audit.run_rows_per_race, ["race_id"], [False]),
])
def test_report_comes_sorted(spark, sf001, job, keys, ascending):
    rows = job(spark, sf001).toPandas()[keys]
    assert len(rows.drop_duplicates()) > 2
    assert rows.equals(rows.sort_values(keys, ascending=ascending, na_position="last", ignore_index=True))
