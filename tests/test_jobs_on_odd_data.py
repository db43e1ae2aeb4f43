"""Every named job runs over the odd copy of the tables (nulls, repeats, broken rows)."""

from __future__ import annotations

import pytest

from nextaction.__main__ import jobs, main
from nextaction.operators.decision_table import RuleSetError

JOBS = sorted(jobs().items())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_odd_data(spark, odd, name, job):
    if name == "decision_table_decisions":
        # The odd copy's cards_extended lost a category; the job must refuse it.
        with pytest.raises(RuleSetError):
            job(spark, odd)
        return
    rows = job(spark, odd).collect()
    assert isinstance(rows, list)


def test_command_line_writes_a_job_result(spark, sf_small, scratch):
    assert main(["outcome_counts", sf_small, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
