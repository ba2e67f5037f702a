"""The shared work folder."""

from __future__ import annotations

from barogram.session import new_run_dir, shared_dir


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))
