"""Late rows of live sources: judged as in the batch audits, kept across batches, restarts and replays."""

import random
from clickpulse.streaming import lateness


def click(partition, offset, ts, text=None):
    value = text or f'{{"user_id": "u", "timestamp": {ts}}}'
    return ("log_user_action", partition, offset, None, bytearray(value.encode()), None)


def test_a_replayed_batch_finds_the_state_it_first_saw(spark, tmp_path):
    folder = str(tmp_path / "state")
    for batch_id, n in [(0, 5), (1, 6), (2, 7), (2, 7)]:
        before = lateness._read_state(spark, folder, batch_id, lateness.COUNTS).collect()
        assert [r["n"] for r in before] == ([n - 1] if batch_id else [])
        lateness._write_state(spark.createDataFrame([(0, n)], lateness.COUNTS), folder, batch_id)
