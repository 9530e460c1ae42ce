"""End-to-end CLI tests, from argument parsing to report output."""

import pytest

from plumbline.cli import main
from plumbline.jobs.daily_topics import DailyTopicStore
from plumbline.plans import linear, streams_sql
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING
from plumbline.sources.day_folders import write_day_folders
from plumbline.sources.tables import table_path
from plumbline.sources.topic_files import read_topics
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_column
from tests.support.odd_tables import format_article_line


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_cli(*args):
        report_path = str(tmp_path_factory.mktemp("cli") / "report")
        main([*map(str, args), "--report", report_path])
        return spark.read.parquet(report_path)

    return run_cli


def write_day_partition(base_dir, day, *lines):
    (partition_dir := base_dir / f"stat_date={day}").mkdir(parents=True, exist_ok=True)
    (partition_dir / "lines").write_bytes(
        "".join(line + "\n" for line in lines).encode()
    )


def test_query_command_prints_result(spark, odd, capsys):
    main(["query", "dataset_counts", odd.path])
    assert "max_entries" in capsys.readouterr().out


def test_audit_saves_model_and_vocabulary_for_comparison(odd, run, tmp_path):
    rows_path, models_path, lines_path = (
        table_path(odd.path, name)
        for name in ("token_rows", "saved_logistic", "vocabulary_lines")
    )
    run(
        "audit-logistic",
        rows_path,
        tmp_path,
        "--models",
        models_path,
        "--vocabularies",
        lines_path,
    )
    vocabulary_path = tmp_path / "vocabulary"
    report_df = run(
        "compare-models",
        "--models",
        *[tmp_path] * 2,
        "--vocabularies",
        *[vocabulary_path] * 2,
    )
    assert_same_rows(
        report_df.select("model_a", "n_missing", "cosine"), [(0, 0, 1.0), (1, 0, 1.0)]
    )
    rerun_df = run("audit-logistic", rows_path, tmp_path, "--models", tmp_path)
    assert_same_rows(rerun_df.select("n_missing", "cosine"), [(0, 1.0)])


def test_wide_model_overwrites_narrow_model_and_can_be_audited(
    spark, run, settings, tmp_path
):
    rows = [(1.0, "a,b"), (0.0, "b"), (1.0, "a"), (0.0, "")]
    spark.createDataFrame(rows, "label double, packed string").createOrReplaceTempView(
        "examples"
    )
    assert collect_column(run("replace-logistic", "examples", tmp_path), "is_new") == [
        True,
        True,
    ]
    narrow_files = set(tmp_path.rglob("part-*"))
    settings({BROADCAST_BYTES_SETTING: 60})
    audit_df = run("audit-logistic", "examples", tmp_path, "--models", tmp_path)
    assert narrow_files and not narrow_files & set(tmp_path.rglob("part-*"))
    comparison_df = run("compare-models", "--models", tmp_path, tmp_path)
    rerun_df = run("audit-logistic", "examples", tmp_path, "--models", tmp_path)
    cosines = [
        cosine
        for df in (audit_df, comparison_df, rerun_df)
        for cosine in collect_column(df, "cosine")
    ]
    assert cosines == pytest.approx([1] * 4)


def test_columns_option_maps_columns_by_position(spark, odd, run):
    odd.table(spark, "dense_rows").toDF("a", "b", "c", "d").createOrReplaceTempView(
        "unnamed"
    )
    models_path = table_path(odd.path, "saved_linear")
    column_args = ["--columns", "row_id", "label", "packed"]
    report_df = run("audit-linear", "unnamed", "--models", models_path, *column_args)
    assert_same_rows(report_df, linear.audit_linear(spark, odd.path))


def test_reg_mode_selects_regressor(odd, run, tmp_path):
    report_df = run(
        "evaluate-boosting", "reg", table_path(odd.path, "device_profiles"), tmp_path
    )
    assert collect_column(report_df, "n_trees") == [3]


def test_daily_topics_applies_day_and_threshold_options(spark, odd, run, tmp_path):
    write_day_folders(odd.table(spark, "article_lines"), str(tmp_path / "in"))
    options = ["--day", "20170302", "--threshold", 0.5, "--text", tmp_path / "text"]
    report_df = run("daily-topics", tmp_path / "in", tmp_path, *options)
    _, topics = brute_force.cluster(
        [a for a in odd.articles if a.stat_date == "20170302"], 0.5
    )
    members = [[member.doc_id for member in topic.members] for topic in topics]
    assert collect_column(report_df.orderBy("topic_id"), "doc_ids") == members
    exported = collect_column(read_topics(spark, str(tmp_path / "text")), "members")
    assert_same_rows(exported, [ids for ids in members if " " not in "".join(ids)])


def test_rerun_overwrites_topics_and_text_by_day_even_with_empty_input(
    spark, run, tmp_path
):
    def run_and_get_doc_ids(*options):
        run(
            "daily-topics",
            tmp_path / "in",
            tmp_path,
            "--text",
            tmp_path / "text",
            *options,
        )
        stored_ids = collect_column(
            DailyTopicStore(spark, str(tmp_path)).report(), "doc_ids"
        )
        assert_same_rows(
            collect_column(read_topics(spark, str(tmp_path / "text")), "members"),
            stored_ids,
        )
        return sorted(doc_id for (doc_id,) in stored_ids)

    for day, doc_id in {"20170301": "a", "20170302": "b", "20170303": "c"}.items():
        write_day_partition(
            tmp_path / "in", day, format_article_line(doc_id, "w:1", [1])
        )
    assert run_and_get_doc_ids() == ["a", "b", "c"]
    write_day_partition(
        tmp_path / "in", "20170302", format_article_line("new", "w:1", [1])
    )
    assert run_and_get_doc_ids("--day", "20170302") == ["a", "c", "new"]
    write_day_partition(tmp_path / "in", "20170302")
    assert run_and_get_doc_ids("--day", "20170302") == ["a", "c"]
    write_day_partition(tmp_path / "in", "20170301")
    assert run_and_get_doc_ids() == ["c"]


def test_backfill_deduplicates_against_file_input_and_retains_all_rejects(
    spark, run, tmp_path
):
    def backfill(*late_rows):
        schema = "line_id bigint, stat_date string, line string"
        spark.createDataFrame(late_rows, schema).createOrReplaceTempView("late")
        return (
            run("backfill-topics", "late", tmp_path)
            .select("n_punctual", "n_late")
            .first()
        )

    day = "20170301"
    line = format_article_line("d", "w:1", [1]) + "\r"
    write_day_partition(tmp_path / "in", day, line, line)
    run("daily-topics", tmp_path / "in", tmp_path)
    assert backfill((1, day, line), (2, day, "malformed")) == (2, 0)
    # The input files contained the line twice, so only its third occurrence counts as new.
    second_batch = (3, day, line), (4, day, line), (5, "20170302", "malformed")
    assert backfill(*second_batch) == backfill(*second_batch) == (2, 1)
    assert sorted(
        collect_column(DailyTopicStore(spark, str(tmp_path)).late_rejects(), "line_id")
    ) == [2, 5]


def test_ingest_preserves_lines_and_overwrites_by_day(spark, run, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 20, "spark.sql.files.openCostInBytes": 1}
    )
    lines = ["\ufeff\ufeffa", "", " ", '"b\\\r', "\ufeff", "é", "é"]
    write_day_partition(tmp_path / "in", "20170301", *lines)
    write_day_partition(tmp_path / "in", "20170302", "gone later")
    (tmp_path / "in" / "stat_date=20170301" / "more").write_bytes(
        "\ufeff\nno ending".encode()
    )
    run("ingest-days", tmp_path / "in", tmp_path)
    write_day_partition(tmp_path / "in", "20170302")
    report_df = run("ingest-days", tmp_path / "in", tmp_path, "--day", "20170302")
    assert_same_rows(report_df, [("20170301", 9)])
    stored_df = spark.read.parquet(str(tmp_path / "lines")).drop("stat_date")
    assert_same_rows(stored_df, enumerate([*lines, "\ufeff", "no ending"]))


def test_stream_processes_all_input_files(odd, run, tmp_path):
    input_path = table_path(odd.path, "dense_rows")
    models_path = table_path(odd.path, "saved_linear")
    report_df = run("stream-daily-error", input_path, tmp_path, "--models", models_path)
    assert_same_rows(report_df, odd.sql(streams_sql.STREAM_DAILY_ERROR).fetchall())
