"""Where jobs keep their outputs and state."""

from __future__ import annotations

from airshed.plans.workspace import STATE_FORMAT, input_tag, job_folder, run_id, shared_root


def test_run_ids_are_unique_and_time_ordered():
    ids = [run_id() for _ in range(50)]
    assert len(set(ids)) == 50
    assert all(i.startswith("run-") for i in ids)
    assert [i.split("-")[1] for i in ids] == sorted(i.split("-")[1] for i in ids)


def test_job_folders_are_stable_per_input_and_versioned(spark):
    a = job_folder(spark, "weekly", "/data/one")
    assert a == job_folder(spark, "weekly", "/data/one")
    assert a != job_folder(spark, "weekly", "/data/two")
    assert a.startswith(shared_root(spark)) and f"/{STATE_FORMAT}/weekly/" in a
    assert input_tag("/data/one") == input_tag("/data/one") != input_tag("/data/two")
