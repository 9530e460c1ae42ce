"""Test scratch storage for intermediate results and size limit checks."""

from types import SimpleNamespace

import pytest

from plumbline.runtime import limits, scratch
from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.files import SharedPath


def make_stub_session(master, spark, conf):
    """Create a stub SparkSession with the given master and config, using the real file system."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc, _jvm=spark._jvm, _jsc=spark._jsc)


def test_scratch_folders_use_configured_checkpoint_dir(spark, tmp_path):
    session = make_stub_session(
        "yarn", spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    )
    folders = {scratch.create_scratch_folder(session, "test") for _ in range(2)}
    assert folders == set(map(str, tmp_path.iterdir())) and len(folders) == 2


def test_local_mode_creates_and_reuses_default_checkpoint_dir(spark):
    session = make_stub_session("local[2]", spark, {})
    root = scratch.get_checkpoint_root(session)
    assert (
        SharedPath(spark, root).exists()
        and scratch.get_checkpoint_root(session) == root
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        inner_folder = scratch.create_scratch_folder(spark, "test")
    assert (
        SharedPath(spark, outer_folder).exists()
        and not SharedPath(spark, inner_folder).exists()
    )


def test_cluster_requires_configured_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_stub_session("yarn", spark, {}))


def test_broadcast_check_measures_nested_values(spark, settings):
    settings({limits.BROADCAST_BYTES_SETTING: 10_000})
    assert limits.can_broadcast(spark.range(100))
    assert not limits.can_broadcast(spark.range(1).selectExpr("sequence(1, 10000)"))


def test_broadcast_check_short_circuits_on_large_table(spark, settings):
    settings({limits.BROADCAST_BYTES_SETTING: 10_000})
    assert not limits.can_broadcast(spark.range(10**15))
    assert limits.can_broadcast(spark.range(10**5).filter("id % 1000 = 0"))


def test_materialize_and_clean_up_removes_intermediate_files(spark):
    files = []

    def build():
        intermediate_df = scratch.materialize(spark.range(5))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 1")

    assert scratch.materialize_and_clean_up(build).count() == 3
    assert files and not any(SharedPath(spark, file).exists() for file in files)


def test_materializing_large_rows_does_not_retain_large_off_heap_buffers(spark):
    def get_off_heap_bytes():
        management = spark._jvm.java.lang.management
        bean_class = management.BufferPoolMXBean._java_lang_class
        pools = management.ManagementFactory.getPlatformMXBeans(bean_class)
        empty_args = spark.sparkContext._gateway.new_array(spark._jvm.Object, 0)
        get_memory_used = next(
            m for m in bean_class.getMethods() if m.getName() == "getMemoryUsed"
        )
        return sum(get_memory_used.invoke(pool, empty_args) for pool in pools)

    baseline_bytes = get_off_heap_bytes()
    df = spark.range(10, 100, numPartitions=1).selectExpr(
        "repeat(string(id), 500000) AS text"
    )
    assert scratch.materialize(df).filter("length(text) = 1000000").count() == 90
    assert get_off_heap_bytes() - baseline_bytes < 30_000_000


def test_bounded_collect_raises_instead_of_truncating(spark):
    assert len(limits.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        limits.collect_at_most(spark.range(4), 3, "rows")


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    actual = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(20)
    )
    assert actual == [(n, "test") for n in range(20)]
