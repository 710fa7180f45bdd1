"""Work folders: a release removes only folders the calling thread made after its mark."""

from __future__ import annotations

import threading
from pathlib import Path

from blotter.session import materialize, release_work, work_mark, work_path


def _local(path: str) -> Path:
    return Path(path.replace("file:", ""))


def test_release_removes_only_this_threads_folders(spark):
    kept_before = materialize(spark.range(3), "before")
    mark = work_mark(spark)
    mine = work_path(spark, "mine")
    spark.range(5).write.parquet(mine)
    other: list[str] = []

    def elsewhere():
        other.append(work_path(spark, "other"))
        spark.range(2).write.parquet(other[0])

    t = threading.Thread(target=elsewhere)
    t.start()
    t.join()
    assert release_work(spark, mark) == 1
    assert not _local(mine).exists()
    assert _local(other[0]).is_dir()
    assert kept_before.count() == 3
    assert release_work(spark, mark) == 0
