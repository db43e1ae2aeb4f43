"""Shared work folders and the job listing."""

from __future__ import annotations

from nextaction.__main__ import jobs, main
from nextaction.session import new_work_dir, shared_root


def test_work_dirs_are_unique_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_every_job_explains_itself(capsys):
    found = jobs()
    assert len(found) >= 55
    for name, fn in found.items():
        assert (fn.__doc__ or "").strip(), name
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(found)
