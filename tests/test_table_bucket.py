"""Tests for the Parquet-backed TableBucket and its underlying BatchTable."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from bucketframe.plans.fill import fill_bucket
from bucketframe.plans.objects import delete_objects, read_objects, write_objects
from bucketframe.plans.run import JobOptions
from bucketframe.sources import places
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import BucketError
from bucketframe.sources.scratch import materialize
from bucketframe.sources.table_bucket import TableBucket
from tests.buckets import read_bucket_contents, make_bucket, make_objects_table, plain
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    spark_settings,
)


def test_changes_apply_in_order_and_survive_compaction(spark, tmp_path):
    bucket = make_bucket(
        spark, tmp_path, "table", plain(kept=b"base", gone=b"base", back=b"base")
    )
    delete_objects(
        spark.createDataFrame([("gone",), ("back",)], "object_key string"), bucket
    )
    write_objects(
        spark.createDataFrame(make_objects_table({"back": (b"again", {"a": "1"})})),
        bucket,
    )
    expected = plain(kept=b"base") | {"back": (b"again", {"a": "1"})}
    assert read_bucket_contents(bucket) == expected

    bucket.compact()
    reopened = TableBucket(spark, bucket.location)
    assert read_bucket_contents(reopened) == expected
    assert all("/snapshots/" in file for file in reopened.scan().inputFiles())
    delete_objects(spark.createDataFrame([("kept",)], "object_key string"), reopened)
    assert read_bucket_contents(reopened) == {"back": expected["back"]}


def test_failed_write_commits_no_objects(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "table", plain(ab=b"before"))
    body = when(col("id") == 99, raise_error(lit("executor lost"))).otherwise(
        lit(b"half")
    )
    objects_df = spark.range(0, 100, 1, 4).select(
        format_string("key%d", "id").alias("object_key"),
        body.alias("body"),
        lit(4).alias("size_bytes"),
    )
    with pytest.raises(Exception, match="executor lost"):
        write_objects(objects_df, bucket)

    assert read_bucket_contents(bucket) == plain(ab=b"before")


def test_uncommitted_files_are_ignored(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "table", {})
    uncommitted_dir = Path(
        bucket.location.removeprefix("file:"), "changes", "batch=1", "write=dead"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1 made up: cut off")

    assert read_bucket_contents(bucket) == {}


def test_read_selects_rows_across_splits_and_row_groups_without_shuffling_bodies(
    spark, tmp_path
):
    objects = {f"key{i:03d}": (bytes([i % 256]) * i, {"n": str(i)}) for i in range(400)}
    bucket = make_bucket(spark, tmp_path, "table", objects)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        entries_df = bucket.list().where("size_bytes % 7 = 0 OR size_bytes = 399")
        assert entries_df.select(spark_partition_id()).distinct().count() > 2
        result_df = bucket.read(entries_df, tasks=3)
        actual = {
            key: (body, dict(meta))
            for key, body, meta in collect_rows(
                result_df.select("object_key", "body", "user_metadata")
            )
        }

    assert actual == {
        key: obj
        for key, obj in objects.items()
        if len(obj[0]) % 7 == 0 or key == "key399"
    }
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(result_df)
    )
    assert (
        shuffle_inputs
        and not any("body#" in columns for columns in shuffle_inputs)
        and "Arrow" not in get_physical_plan(result_df)
    )


def test_read_opens_only_required_files_and_detects_replaced_files(spark, tmp_path):
    for name in ("wanted", "replaced", "unasked"):
        pq.write_table(
            make_objects_table(plain(**{name: b"first"})), tmp_path / f"{name}.parquet"
        )
    bucket = TableBucket(spark, str(tmp_path))
    entries_df = materialize(bucket.list().where("object_key != 'unasked'"), "entries")
    pq.write_table(
        make_objects_table(plain(other=b"second")), tmp_path / "replaced.parquet"
    )
    (tmp_path / "unasked.parquet").write_bytes(
        b"made up: not Parquet, so that reading it fails"
    )

    result_df = bucket.read(entries_df, tasks=1).select(
        "object_key", "body", "error_text"
    )
    assert_same_rows(
        result_df, [("wanted", b"first", None), ("replaced", None, "no such key")]
    )


def test_row_group_size_is_bounded_for_compressible_bodies(spark, tmp_path):
    bucket = TableBucket.create(spark, str(tmp_path / "bucket"))
    with spark_settings(spark, {"parquet.block.size": str(2**20)}):
        fill_bucket(bucket, 2**16, 100, JobOptions("numeric", tasks=1))

    (file,) = (tmp_path / "bucket").rglob("*.parquet")
    metadata = pq.ParquetFile(file).metadata
    assert (
        max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        <= 17
    )


@pytest.mark.parametrize("bound", ["MAX_FILES_NAMED", "MAX_MASKS_BROADCAST"])
def test_read_falls_back_to_shuffle_join_above_broadcast_limits(
    spark, tmp_path, monkeypatch, bound
):
    monkeypatch.setattr(places, bound, 1)
    bucket = make_bucket(
        spark, tmp_path, "table", plain(kept=b"base", replaced=b"base", unasked=b"base")
    )
    write_objects(
        spark.createDataFrame(make_objects_table(plain(replaced=b"new"))), bucket
    )
    keys_df = spark.createDataFrame(
        [("kept",), ("replaced",), ("absent",)], "object_key string"
    )

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = read_objects(keys_df, bucket).select(
            "object_key", "body", "error_text"
        )
        assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df,
        [
            ("kept", b"base", None),
            ("replaced", b"new", None),
            ("absent", None, "no such key"),
        ],
    )


def test_create_rejects_existing_path_and_missing_base_table(spark, tmp_path):
    with pytest.raises(BucketError, match="already exists"):
        TableBucket.create(spark, str(tmp_path))
    with pytest.raises(BucketError, match="no table"):
        TableBucket.create(spark, str(tmp_path / "new"), base=str(tmp_path / "absent"))


def test_batch_table_appends_idempotently_and_prunes_period_partitions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "at long", period=expr("at DIV 10"))
    for batch_id in range(4):
        table.append(
            spark.sql(f"SELECT explode(array({batch_id}, 10 + {batch_id})) AS at"),
            batch_id,
        )
    replayed_df = table.append(spark.sql("SELECT 99 AS at"), 3)

    assert_same_rows(replayed_df, [(3, 3, 0), (13, 3, 1)])
    assert_same_rows(
        table.rows(since=1, before=3).select("at"), [(1,), (2,), (11,), (12,)]
    )
    assert_same_rows(table.append(spark.sql("SELECT 20 AS at")), [(20, 4, 2)])
    recent_df = table.rows(periods=[1, 2]).select("at")
    assert_same_rows(recent_df, [(10,), (11,), (12,), (13,), (20,)])
    assert re.search(
        r"PartitionFilters: \[period#\d+L IN \(1,2\)\]", get_physical_plan(recent_df)
    )
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(spark.sql("SELECT 0 AS at"), 0)
