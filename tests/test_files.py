"""Test table and text file I/O: byte-exact content, read order and overwrite behaviour."""

import pytest
from pyspark.sql import functions as F

from plumbline.jobs.quarantine import quarantine
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.plans import inputs
from plumbline.sources import (
    day_folders,
    tables,
    topic_files,
    vocabulary_files,
    weight_files,
)
from tests.support.compare import assert_same_rows, collect_column


def content(directory):
    return b"".join(file.read_bytes() for file in sorted(directory.glob("part-*")))


def test_scan_reads_catalog_table(spark, odd):
    odd.table(spark, "point_rows").write.saveAsTable("points")
    expected_df = tables.scan_table(
        spark, tables.table_path(odd.path, "point_rows"), ["tag"]
    )
    assert_same_rows(tables.scan_table(spark, "default.points", ["tag"]), expected_df)


def test_schema_validation_reports_all_errors(spark):
    with pytest.raises(
        ValueError, match="tag should be string but is int; packed .* missing"
    ):
        tables.validate_schema(spark.range(1).withColumn("tag", F.lit(1)), "point_rows")


def test_quarantine_preserves_rows_and_overwrites_previous_output(spark, odd, tmp_path):
    df = odd.table(spark, "dense_rows")
    output_path = str(tmp_path / "dense_rows")
    quarantine({"dense_rows": df}, str(tmp_path))
    assert_same_rows(spark.read.parquet(output_path).drop("status"), df)
    with pytest.raises(ValueError, match="dense_rows has a row with the status"):
        quarantine({"dense_rows": df}, str(tmp_path), strict=True)
    valid_df = df.filter("row_id = -1").distinct()
    report_df = quarantine({"dense_rows": valid_df}, str(tmp_path), strict=True)
    assert_same_rows(report_df, [("dense_rows", "ok", 1)])


def test_line_order_is_preserved_across_files_and_splits(spark, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"é{number}" if number % 50 else "" for number in range(900)]
    for day in ("20170301", "20170302"):
        (partition_dir := tmp_path / f"stat_date={day}").mkdir()
        (partition_dir / "c").write_bytes("\n".join(lines[610:]).encode())
        (partition_dir / "b").write_bytes(
            "".join(f"{line}\r\n" for line in lines[10:610]).encode()
        )
        (partition_dir / "a").write_bytes(
            "".join(f"{line}\n" for line in lines[:10]).encode()
        )
    all_days_df = day_folders.read_day_folders(spark, str(tmp_path))
    assert collect_column(all_days_df.orderBy("line_id"), "line") == lines * 2
    single_day_df = day_folders.read_day_folders(spark, str(tmp_path), "20170302")
    assert_same_rows(single_day_df, all_days_df.filter("stat_date = '20170302'"))


def test_day_scan_reads_only_requested_partition(spark, odd, tmp_path):
    base_dir = str(tmp_path / "days")
    day_folders.write_day_folders(odd.table(spark, "article_lines"), base_dir)
    files = day_folders.scan_day_partition(spark, base_dir, "20170303").inputFiles()
    assert files and all("stat_date=20170303" in file for file in files)
    assert day_folders.scan_day_partition(spark, base_dir, "19990101").isEmpty()
    with pytest.raises(ValueError, match="YYYYMMDD"):
        day_folders.scan_day_partition(spark, base_dir, "2017*")
    with pytest.raises(FileNotFoundError):
        day_folders.read_day_folders(spark, f"{base_dir}-missing")


def test_leading_byte_order_mark_is_preserved(spark, tmp_path):
    (partition_dir := tmp_path / "stat_date=20170301").mkdir()
    (partition_dir / "marked").write_bytes("\ufeffa 0\na 1\n".encode())
    (partition_dir / "plain").write_bytes("b 0\n\ufeffb 1\n".encode())
    scanned_df = day_folders.scan_day_partition(spark, str(tmp_path), "20170301")
    assert_same_rows(
        collect_column(scanned_df, "doc_id"), ["\ufeffa 0", "a 1", "b 0", "\ufeffb 1"]
    )
    lines_df = vocabulary_files.read_vocabulary_files(
        spark, {7: str(partition_dir / "marked")}
    )
    assert_same_rows(lines_df.select("line_no", "line"), [(1, "\ufeffa 0"), (2, "a 1")])


def test_vocabulary_file_round_trip(spark, tmp_path):
    entries = [('"é"', 0), ("a b", 1), ("a\tb", 2), ("\\N", 3)]
    for rows in ([("earlier", 0)], entries):
        vocabulary_df = spark.createDataFrame(rows, "feature string, idx bigint")
        vocabulary_files.write_vocabulary(vocabulary_df, str(tmp_path))
    assert content(tmp_path / "vocabulary") == '"é" 0\r\n\\N 3\r\n'.encode()
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejects")), entries[1:3])
    loaded_df = vocabulary_files.read_vocabulary(spark, str(tmp_path))
    assert_same_rows(loaded_df.drop("line"), entries[::3])


def test_vocabulary_keeps_last_valid_line_per_feature(spark, tmp_path):
    (tmp_path / "names.txt").write_bytes(b"a 0\r\nb 1 old\n\r\na 1\na 2\n")
    lines_df = vocabulary_files.read_vocabulary_files(
        spark, {7: str(tmp_path / "names.txt")}
    )
    models_df = spark.createDataFrame(
        [(7, 0.0, [1.0, 2.0])], tables.SCHEMAS["saved_logistic"]
    )
    saved_models = SavedLogistic(models_df, lines_df)
    assert_same_rows(saved_models.vocabularies(), [(7, "a", 1, 2), (7, "b", 1, 1)])
    assert_same_rows(saved_models.unusable_lines(), [(7, 3, ""), (7, 5, "a 2")])


def test_weights_round_trip_exactly_across_part_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": False})
    values = [0.0, 5e-324, 1.7976931348623157e308, *(1 / n for n in range(1, 400))]
    entries = [(1, idx, value) for idx, value in enumerate(values)]
    for rows in ([(2, 0, 1.0)], entries[::-1]):
        weights_df = spark.createDataFrame(
            rows, "model_id bigint, idx bigint, weight double"
        )
        weight_files.write_weights(weights_df, str(tmp_path))
    partition_dir = tmp_path / "weights" / "model_id=1"
    assert len(list(partition_dir.glob("part-*"))) > 1
    assert list(map(float, content(partition_dir).split(b"\r\n")[:-1])) == values
    assert_same_rows(
        weight_files.read_weights(spark, str(tmp_path)), entries, tolerance=0
    )


def test_topics_with_delimiters_in_member_ids_are_rejected(spark, odd, tmp_path):
    topic_files.write_topics(inputs.saved_topics(spark, odd.path), str(tmp_path))
    rejected_ids = [
        t.topic_id for t in odd.rows("saved_topics") if {"a b", "a,b"} & set(t.members)
    ]
    assert_same_rows(
        collect_column(spark.read.parquet(str(tmp_path / "rejects")), "topic_id"),
        rejected_ids,
    )
