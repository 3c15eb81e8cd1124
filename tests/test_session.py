"""Session settings: shuffle partition sizing and the shared work folder."""

from cratedig.session import SHUFFLE_PARTITION_BYTES, initial_shuffle_partitions, new_work_dir, work_root


def test_initial_shuffle_partitions_follow_the_largest_shuffle():
    assert initial_shuffle_partitions(0, 8) == 16
    assert initial_shuffle_partitions(SHUFFLE_PARTITION_BYTES * 1000, 8) == 1000
    assert initial_shuffle_partitions(SHUFFLE_PARTITION_BYTES * 1000 + 1, 8) == 1001
    assert initial_shuffle_partitions(5 * 1024**4, 4000) == 20480


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == root.rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second
