"""The command-line runner writes a job's result in the chosen format."""

from clickpulse.__main__ import main
from clickpulse.plans import events


def test_runner_writes_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "unpaid")
    main(["unpaid_orders", small_dir, out, "--format", "json"])
    written = spark.read.schema(events.unpaid_orders(spark, small_dir).schema).json(out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, events.unpaid_orders(spark, small_dir).collect()))
