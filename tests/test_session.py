"""Stage folders under the checkpoint folder."""

import os

from pagelens.session import release_work_dirs, work_dir


def test_release_removes_only_own_folders(spark, scratch):
    keep = os.path.join(scratch, "not-mine")
    os.makedirs(keep)
    a = work_dir(spark, "probe")
    spark.range(3).write.parquet(a)
    b = work_dir(spark, "never-written")
    local = a.replace("file:", "")
    assert os.path.isdir(local)
    assert release_work_dirs(spark) >= 1
    assert not os.path.exists(local) and not os.path.exists(b.replace("file:", ""))
    assert os.path.isdir(keep)
    assert release_work_dirs(spark) == 0
