"""The common-records stream over restarts."""

from ferry.snapshots import latest_snapshot
from ferry.streaming.batches import run_until_idle
from ferry.streaming.records import common_rows


def test_a_record_that_passes_three_drops_out(spark, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()

    def arrive(name: str, times: int) -> int:
        (feeds / name).write_text("_id\n" + "a\n" * times)
        run_until_idle(common_rows(spark, str(feeds), "_id string", str(tmp_path / "out"), str(tmp_path / "state"), cols=["_id"]))
        return latest_snapshot(spark, str(tmp_path / "out")).count()

    assert arrive("one.csv", 3) == 1
    assert arrive("two.csv", 1) == 0
