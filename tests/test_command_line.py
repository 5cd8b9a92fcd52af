"""The command-line entry point runs batch and streaming jobs over a text landing folder."""

from __future__ import annotations

import glob
import os

from airshed.__main__ import main

# Made-up landed files: a header, a carriage return and a blank last line among valid readings.
LANDED = {
    "f1.csv": "A,10,1578312000000\nB,30,1578916800000\ncounty,aqi,time\nA,20,1580817600000\n",
    "f2.csv": "B,45,1551441600000\r\nA,50,1583496000000\nA,5,1617537600000\n\n",
}


def make_landing(folder):
    os.makedirs(folder)
    for name, text in LANDED.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def report_lines(folder):
    return [
        line
        for path in sorted(glob.glob(os.path.join(folder, "part-*")))
        for line in open(path, encoding="utf-8").read().split("\n")
        if line
    ]


def test_batch_job_from_text_landing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    make_landing(landing)
    main(["weekday_ranking_job", "--landing", landing, "--output", os.path.join(scratch, "out")])
    (run,) = glob.glob(os.path.join(scratch, "out", "run-*"))
    assert report_lines(os.path.join(run, "report")) == ["Friday\t50.0", "Tuesday\t20.0", "Monday\t20.0", "Sunday\t5.0"]
    quarantine = spark.read.parquet(os.path.join(run, "validated")).where("kind = 'quarantine'").collect()
    assert sorted((os.path.basename(r.source_file), r.line_no) for r in quarantine) == [
        ("f1.csv", 3),
        ("f2.csv", 1),
        ("f2.csv", 4),
    ]


def test_streaming_job_from_text_landing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    make_landing(landing)
    main(
        ["stream_month_ranking", "--landing", landing, "--text", "--max-files", "1", "--output", os.path.join(scratch, "state")]
    )
    main(["stream_line_quarantine", "--landing", landing, "--text", "--output", os.path.join(scratch, "bad")])
    assert os.path.isdir(os.path.join(scratch, "state", "compacted"))
    bad = spark.read.parquet(os.path.join(scratch, "bad", "quarantine")).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no) for r in bad) == [
        ("f1.csv", 3),
        ("f2.csv", 1),
        ("f2.csv", 4),
    ]
