"""Test that writes to table stores are idempotent and atomic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from plumbline.jobs.daily_topics import DailyTopicStore
from plumbline.jobs.device_scores import DeviceScoreTable
from plumbline.jobs.topic_store import TopicStore
from plumbline.jobs.vocabulary_table import VocabularyTable
from plumbline.operators.rows import add_up
from plumbline.operators.topics.articles import is_late
from plumbline.plans import inputs, logistic_sql, vocabularies_sql
from plumbline.sources import table_store
from plumbline.sources.table_store import ChangeSet, TableStore
from tests.support.compare import assert_same_rows, collect_column
from tests.support.odd_tables import format_article_line


def list_files_by_day(folder):
    return {
        day.name[-8:]: set(day.iterdir())
        for day in (folder / "days").glob("stat_date=*")
    }


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    TableStore(spark, str(tmp_path)).commit(
        ChangeSet(add={"a": spark.range(2), "b": spark.range(1)})
    )
    failing_df = spark.range(1).filter(F.raise_error("made-up failure").isNull())
    with pytest.raises(Exception, match="made-up failure"):
        change = ChangeSet(
            add={"a": spark.range(5)}, replace={"b": failing_df}, notes={"seen": True}
        )
        TableStore(spark, str(tmp_path)).commit(change)
    store = TableStore(spark, str(tmp_path))
    assert (store.version, store.notes) == (1, {})
    assert (store.read("a").count(), store.read("b").count()) == (2, 1)
    assert any("/a/" in folder for folder in store.unused_folders())


def test_commit_from_stale_writer_fails(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit(ChangeSet(notes={"by": "first"}))
    with pytest.raises(OSError, match="cannot rename"):
        second.commit(ChangeSet(notes={"by": "second"}))


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "_PARTS_PER_REWRITE", 2)
    store = TableStore(
        spark, str(tmp_path), {"sums": partial(add_up, key=["id"], values=["n"])}
    )
    for size in range(1, 6):
        df = spark.range(size, numPartitions=1).selectExpr("id", "1L AS n")
        store.commit(ChangeSet(add={"sums": df, "log": df}))
    expected = [(key, 5 - key) for key in range(5)]
    assert_same_rows(store.read("sums"), expected)
    assert_same_rows(store.read("log").groupBy("id").count(), expected)
    assert (
        len({file.rpartition("/")[0] for file in store.read("log").inputFiles()}) == 2
    )


def test_store_expires_only_its_own_parts(spark, tmp_path):
    TableStore(spark, str(tmp_path)).commit(ChangeSet(replace={"a": spark.range(1)}))
    store = TableStore(spark, str(tmp_path))
    for size in (2, 3, 4):
        store.commit(ChangeSet(replace={"a": spark.range(size)}))
    assert sorted(int(part.name[:8]) for part in (tmp_path / "a").iterdir()) == [
        1,
        3,
        4,
    ]


def test_extending_vocabulary_is_idempotent(spark, odd, tmp_path):
    saved_model = inputs.saved_logistic(spark, odd.path, newest=1)
    for _ in range(2):
        table = VocabularyTable(spark, str(tmp_path))
        table.initialize(saved_model.vocabularies(), saved_model.newest_width)
        table.extend(inputs.examples(spark, odd.path))
    assert_same_rows(
        table.read(), odd.sql(vocabularies_sql.EXTEND_VOCABULARY).fetchall()
    )


def test_late_and_duplicate_records_do_not_overwrite_newer_scores(spark, odd, tmp_path):
    df = odd.table(spark, "token_rows")
    models = inputs.saved_logistic(spark, odd.path).models()
    for batch_df in (df, df.filter("logged_at IS NULL OR day(logged_at) < 4")):
        DeviceScoreTable(spark, str(tmp_path)).upsert(batch_df, models)
    actual = DeviceScoreTable(spark, str(tmp_path)).read().drop("logged_at")
    assert_same_rows(actual, odd.sql(logistic_sql.UPSERT_DEVICE_SCORES).fetchall())


def test_topic_store_skips_merged_lines_and_matches_inserted_topics(
    spark, odd, tmp_path
):
    def merge(*line_ids):
        rows = [
            (n, "20170301", format_article_line(f"d{n}", "new:1", [1]))
            for n in line_ids
        ]
        store = TopicStore(spark, str(tmp_path))
        store.initialize(inputs.saved_topics(spark, odd.path))
        store.merge(
            spark.createDataFrame(rows, "line_id bigint, stat_date string, line string")
        )
        return store.report().filter("outcome <> 'unchanged'")

    merge(0, 1)
    assert_same_rows(merge(0, 1), [("inserted", 0, ["d0", "d1"], ["new"], 2.0, 2.0)])
    assert_same_rows(
        merge(-5, 1), [("inserted", 0, ["d0", "d1", "d-5"], ["new"], 3.0, 3.0)]
    )


def test_rerun_fully_overwrites_only_target_date_partition(spark, tmp_path):
    line = format_article_line("d", "a:1", [1])
    for day in ("20170301", "20170302"):
        (folder := tmp_path / "input" / f"stat_date={day}").mkdir(parents=True)
        (folder / "lines").write_text(f"{line}\nmalformed\n")
    store = DailyTopicStore(spark, str(tmp_path))
    store.cluster_files(str(tmp_path / "input"))
    files_before = list_files_by_day(tmp_path)
    (folder / "lines").write_text(f"{line}\n" * 3)
    store.cluster_files(str(tmp_path / "input"), "20170302")
    assert list_files_by_day(tmp_path)["20170301"] == files_before["20170301"]
    article_counts = store.report().select("stat_date", "n_articles")
    assert_same_rows(article_counts, [("20170301", 1), ("20170302", 3)])
    assert collect_column(store.malformed_lines(), "stat_date") == ["20170301"]


@pytest.mark.parametrize("shards", [None, 20])
def test_backfill_is_idempotent_and_updates_only_partitions_with_late_data(
    spark, odd, tmp_path, shards
):
    lines = odd.table(spark, "article_lines")
    store = DailyTopicStore(spark, str(tmp_path))
    late_lines = lines.filter(is_late() & (lines.stat_date == "20170302"))
    store.cluster(lines.filter(~is_late()), shards)
    files_before = list_files_by_day(tmp_path)
    store.backfill(late_lines)
    files_after = list_files_by_day(tmp_path)
    assert [day for day in files_after if files_after[day] != files_before[day]] == [
        "20170302"
    ]
    store.backfill(late_lines)
    assert list_files_by_day(tmp_path) == files_after
    article_counts = store.topics().select("topic_id", "n_articles")
    assert_same_rows(article_counts, store.members().groupBy("topic_id").count())
