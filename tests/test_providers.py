"""Test bucket addresses, endpoints and provider clients. All account names and secrets are fake."""

import io
import os
import pickle
import sys
import threading
from functools import partial
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from bucketframe.plans.empty import empty_bucket
from bucketframe.plans.objects import copy_objects, read_objects, write_objects
from bucketframe.plans.run import JobOptions
from bucketframe.plans.saved_syncs import run_saved_syncs
from bucketframe.plans.sync import sync_buckets
from bucketframe.sources import s3
from bucketframe.sources.azure import AzureClient
from bucketframe.sources.bucket import BucketError
from bucketframe.sources.catalog import open_bucket
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.folder import FolderClient
from bucketframe.sources.key_ranges import split_remaining_range
from bucketframe.sources.s3 import S3Client
from bucketframe.sources.store_bucket import StoreBucket
from bucketframe.sources.store_client import CHUNK_BYTES, Entry, Shard
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
)
from tests.stand_ins import (
    IF_NOT_MODIFIED,
    FakeObjectStore,
    FakeContainerClient,
    FakeS3Client,
    get_store_path,
    stand_in_bucket,
)
from tests.support import assert_same_rows, collect_rows, table

FAKE_SECRET_KEY = "made-up-secret-key"


def list_all_keys(client, prefix=""):
    """Return all keys the client lists under the prefix and the number of listing passes required."""
    keys, shards, n_passes = [], [Shard(prefix)], 0
    while shards:
        items = [item for shard in shards for item in client.list(shard)]
        keys += [item.object_key for item in items if isinstance(item, Entry)]
        shards, n_passes = [
            item for item in items if isinstance(item, Shard)
        ], n_passes + 1
    return keys, n_passes


def make_object_store(keys):
    store = FakeObjectStore(":memory:").create()
    store.put_all((key, b"", {}) for key in keys)
    return store


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("ab/0é📁\U0010ffff", min_size=1, max_size=6), max_size=60),
    st.sampled_from(["", "a", "ab"]),
)
def test_sharded_listing_returns_every_key_exactly_once(keys, prefix):
    store = make_object_store(keys)
    expected = sorted(key for key in keys if key.startswith(prefix))
    for client in S3Client(FakeS3Client(store, 2), "b", 4), AzureClient(
        FakeContainerClient(store, 2), IF_NOT_MODIFIED, 3
    ):
        assert sorted(list_all_keys(client, prefix)[0]) == expected


@pytest.mark.parametrize("kind", ["s3", "azure"])
def test_large_flat_prefix_is_listed_in_few_passes(kind):
    keys = [f"lo{number * 2_654_435_761 % 2**32:08x}" for number in range(20_000)]
    store = make_object_store(keys)
    client = (
        S3Client(FakeS3Client(store, 10), "b", 20)
        if kind == "s3"
        else AzureClient(FakeContainerClient(store, 10), None, 20)
    )
    listed_keys, n_passes = list_all_keys(client, "lo")

    assert sum(isinstance(item, Shard) for item in client.list(Shard("lo"))) > 10
    assert sorted(listed_keys) == sorted(keys)
    assert n_passes <= 6, "paging through it one shard at a time would take 1,000"


def test_pagination_continues_past_empty_pages():
    fake_s3 = FakeS3Client(make_object_store(["aa", "ab", "ac"]), 2)
    empty_pages = [{"IsTruncated": True, "NextContinuationToken": ""}] * 50
    sdk = SimpleNamespace(
        list_objects_v2=lambda **kwargs: (
            empty_pages.pop() if empty_pages else fake_s3.list_objects_v2(**kwargs)
        )
    )

    assert list_all_keys(S3Client(sdk, "b", 2))[0] == ["aa", "ab", "ac"]


@pytest.mark.parametrize("size", [0, 3, 4, 8, 9, 50])
def test_s3_create_handles_any_size_and_never_overwrites(monkeypatch, size):
    monkeypatch.setattr(s3, "FIRST_PART_BYTES", 4)
    monkeypatch.setattr(s3, "PARTS_PER_DOUBLING", 2)
    store = make_object_store([])
    body = bytes(range(size))
    client = S3Client(FakeS3Client(store), "b")

    assert client.create("key", io.BytesIO(body), {"a": "1"})
    assert not client.create("key", io.BytesIO(body[::-1]), {})
    assert store.contents() == {"key": (body, {"a": "1"})}


def test_cross_store_copy_records_bytes_transferred(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "s3", plain(ab=b"12345", cd=b""))
    dest = make_bucket(spark, tmp_path, "azure", {})
    report = copy_objects(
        spark.createDataFrame([("ab",), ("cd",)], "object_key string"), origin, dest
    )

    assert_same_rows(
        report.ledger.select("object_key", "size_bytes"), [("ab", 5), ("cd", 0)]
    )


def test_threads_prefetch_only_first_chunk_of_large_body(spark):
    class ReadCheckingStream(io.BytesIO):
        def read(self, size=-1):
            assert (
                size == CHUNK_BYTES
                or threading.current_thread() is threading.main_thread()
            )
            return super().read(size)

    client = SimpleNamespace(
        exists=lambda: True, open=lambda key: (ReadCheckingStream(bytes(3 * 2**20)), {})
    )
    keys_df = spark.range(8).selectExpr("string(id) AS object_key")
    objects_df = read_objects(keys_df, StoreBucket(spark, "s3://large", lambda: client))

    assert collect_rows(
        objects_df.selectExpr("length(body)", "error_text").distinct()
    ) == [(3 * 2**20, None)]


def test_split_ranges_are_contiguous_and_preserve_upper_bound():
    shards = split_remaining_range(Shard("lo", None, "lo5"), ["lo00", "lo09", "lo13"])

    assert shards[0].after == "lo13" and shards[-1].until == "lo5"
    assert all(left.until == right.after for left, right in zip(shards, shards[1:]))


def test_deep_folder_tree_is_listed_in_shards(tmp_path):
    keys = [
        f"{top}/{middle}/{name}"
        for top in "abc"
        for middle in ("_a", ".b", "c")
        for name in "12"
    ] + ["file"]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).touch()
    listed_keys, n_passes = list_all_keys(
        FolderClient(str(tmp_path), entries_per_shard=3)
    )

    assert sorted(listed_keys) == sorted(keys) and n_passes > 1


@pytest.mark.parametrize(
    ("address", "location"),
    [
        ("s3://logs?region=north", "s3://logs"),
        ("S3://logs?region=south&account=a&secret_env=KEY", "s3://logs"),
        ("grid://logs?endpoint=https://Grid.test:8082", "grid://grid.test:8082/logs"),
        ("azure://logs?account=acct", "azure://acct/logs"),
    ],
)
def test_address_is_normalized_to_canonical_location(spark, address, location):
    assert open_bucket(spark, address).location == location


@pytest.mark.parametrize(
    "address",
    [
        "s3://logs",
        "s3://logs?region=",
        "grid://logs?region=north",
        "azure://logs",
        "tape://logs",
        "logs",
        "table:",
        "s3://logs/folder?region=north",
        f"s3://account:{FAKE_SECRET_KEY}@logs?region=north",
        f"s3://logs?region=north&secret={FAKE_SECRET_KEY}",
        f"grid://logs?endpoint=https://account:{FAKE_SECRET_KEY}@grid.test",
    ],
)
def test_invalid_addresses_are_rejected_without_leaking_secrets(spark, address):
    with pytest.raises(BucketError) as exc_info:
        open_bucket(spark, address)
    assert FAKE_SECRET_KEY not in str(exc_info.value)


def test_grid_client_uses_custom_endpoint_path_style_and_env_secret(monkeypatch):
    boto3 = MagicMock()
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    monkeypatch.setitem(sys.modules, "botocore.config", SimpleNamespace(Config=dict))
    monkeypatch.setenv("GRID_KEY", FAKE_SECRET_KEY)
    endpoint = Endpoint("Grid", None, "https://grid.test", "account", "GRID_KEY")
    S3Client.connect(endpoint, "logs")

    client_kwargs = boto3.session.Session().client.call_args.kwargs
    assert (client_kwargs["endpoint_url"], client_kwargs["config"]["s3"]) == (
        "https://grid.test",
        {"addressing_style": "path"},
    )
    assert (
        client_kwargs["aws_access_key_id"],
        client_kwargs["aws_secret_access_key"],
    ) == ("account", FAKE_SECRET_KEY)
    assert FAKE_SECRET_KEY not in repr(
        endpoint
    ) and FAKE_SECRET_KEY.encode() not in pickle.dumps(endpoint)


def test_azure_client_uses_https(monkeypatch):
    blob = MagicMock()
    monkeypatch.setitem(sys.modules, "azure.core", MagicMock())
    monkeypatch.setitem(sys.modules, "azure.storage.blob", blob)
    monkeypatch.setenv("BLOB_KEY", FAKE_SECRET_KEY)
    AzureClient.connect(
        Endpoint("azure", account_name="acct", secret_env="BLOB_KEY"), "logs"
    )

    credential = {"account_name": "acct", "account_key": FAKE_SECRET_KEY}
    blob.ContainerClient.assert_called_once_with(
        "https://acct.blob.core.windows.net", "logs", credential=credential
    )


def test_missing_sdk_error_names_the_package(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "boto3", None)
    with pytest.raises(BucketError, match="boto3"):
        open_bucket(spark, "s3://logs?region=north").check()


def test_secrets_are_redacted_from_ledger_errors(spark):
    class WriteDeniedClient:
        def __init__(self):
            os.environ["MADE_UP_KEY"] = FAKE_SECRET_KEY

        def exists(self):
            return True

        def put(self, key, body, metadata):
            raise PermissionError(f"signature of {FAKE_SECRET_KEY} does not match")

    endpoint = Endpoint("s3", "north", account_name="account", secret_env="MADE_UP_KEY")
    bucket = StoreBucket(
        spark, "s3://refusing", WriteDeniedClient, redact=endpoint.redact
    )
    report = write_objects(
        spark.createDataFrame(make_objects_table(plain(ab=b""))), bucket
    )

    assert_same_rows(
        report.ledger.select("status", "error_text"),
        [("failed", "PermissionError: signature of *** does not match")],
    )


def test_copy_task_is_retried_after_worker_crash(spark, tmp_path):
    store = FakeObjectStore(str(tmp_path / "dest.sqlite")).create()
    objects = plain(**{f"key{number}": bytes([number]) for number in range(40)})

    class CrashingClient(S3Client):
        def create(self, key, body, metadata):
            created = super().create(key, body, metadata)
            if key == "key7" and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return created

    def connect():
        return CrashingClient(
            FakeS3Client(FakeObjectStore(str(tmp_path / "dest.sqlite"))), "dest"
        )

    origin = make_bucket(spark, tmp_path, "azure", objects)
    dest = StoreBucket(spark, "s3://dest", connect, threads=1)
    report = sync_buckets(origin, dest, JobOptions(style=None, tasks=2), delete=True)

    assert collect_ledger_entries(report.ledger) == {
        (key, action, "ok") for key in objects for action in ("copy", "delete")
    }
    assert (
        report.counts["copy_ok"],
        store.contents(),
        read_bucket_contents(origin),
    ) == (40, objects, {})


def test_scan_skips_missing_objects_but_fails_on_unreadable_objects(spark, tmp_path):
    path = str(tmp_path / "store.sqlite")
    FakeObjectStore(path).create().put_all(
        (key, b"", {}) for key in ("fine", "vanished")
    )

    class FailingReadClient(S3Client):
        def open(self, key):
            if key == "denied":
                raise PermissionError("access denied")
            return super().open("absent" if key == "vanished" else key)

    bucket = StoreBucket(
        spark,
        "s3://picky",
        lambda: FailingReadClient(FakeS3Client(FakeObjectStore(path)), "picky"),
    )
    assert read_bucket_contents(bucket) == plain(fine=b"")
    FakeObjectStore(path).put_all([("denied", b"", {})])
    with pytest.raises(Exception, match="denied: PermissionError"):
        read_bucket_contents(bucket)


def test_rejected_bulk_delete_falls_back_to_single_deletes(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "s3", {"ab\0": (b"", {}), "cd": (b"", {})})
    report = empty_bucket(bucket)

    assert (collect_ledger_entries(report.ledger), read_bucket_contents(bucket)) == (
        {("ab\0", "delete", "ok"), ("cd", "delete", "ok")},
        {},
    )


def test_unreachable_store_does_not_fail_other_rules(spark, tmp_path):
    for name in "ab":
        FakeObjectStore(get_store_path(str(tmp_path), name)).create()

    def connect(session, endpoint, bucket_name):
        if bucket_name == "down":
            raise ConnectionError("no route")
        return stand_in_bucket(str(tmp_path), session, endpoint, bucket_name)

    configs_df = table(
        spark,
        "bucket_configs",
        [(name, "s3", "north", None, "x") for name in ("a", "b", "down")],
    )
    rules_df = table(spark, "sync_rules", [(1, "a", "down"), (2, "a", "b", "hex")])
    outcomes_df = run_saved_syncs(rules_df, configs_df, connect=connect).select(
        "rule_id", "outcome", "problem"
    )

    assert_same_rows(
        outcomes_df, [(1, "failed", "ConnectionError: no route"), (2, "done", None)]
    )


def test_dependent_saved_syncs_do_not_block_independent_rules(spark):
    independent_rule_started = threading.Event()

    def connect(session, endpoint, bucket_name):
        if bucket_name == "x":
            independent_rule_started.set()
        raise BucketError("in time" if independent_rule_started.wait(20) else "held up")

    configs_df = table(
        spark, "bucket_configs", [(name, "s3", "north", None, "x") for name in "abxy"]
    )
    rules_df = table(spark, "sync_rules", [(1, "a", "b"), (2, "b", "a"), (3, "x", "y")])
    outcomes_df = run_saved_syncs(rules_df, configs_df, connect=connect, max_parallel=2)

    assert_same_rows(
        outcomes_df.select("rule_id", "problem"),
        [(rule_id, "in time") for rule_id in (1, 2, 3)],
    )


def test_saved_syncs_that_share_a_bucket_run_in_order(spark, tmp_path):
    initial_contents = {"a": plain(k1=b"a", k2=b"a"), "b": plain(k2=b"b"), "c": {}}
    stores = {
        name: FakeObjectStore(get_store_path(str(tmp_path), name)).create()
        for name in initial_contents
    }
    for name, contents in initial_contents.items():
        stores[name].put_all(
            (key, *body_and_metadata) for key, body_and_metadata in contents.items()
        )
    configs = [
        ("a", "s3", "north", None, "x"),
        ("b", "Azure", None, None, "x"),
        ("c", "grid", None, "https://g.test", "x"),
    ]
    configs += [("absent", "s3", "north", None, "x"), ("vague", "s3", None, None, "x")]
    rules = [
        (2, "b", "c", "ALL", None),
        (1, "a", "b", None, True),
        (3, "a", "absent"),
        (4, "vague", "c"),
    ]

    outcomes_df = run_saved_syncs(
        table(spark, "sync_rules", rules),
        table(spark, "bucket_configs", configs),
        connect=partial(stand_in_bucket, str(tmp_path)),
    )

    assert_same_rows(
        outcomes_df.select(
            "rule_id", "outcome", "problem", "n_copied", "n_deleted", "n_conflicts"
        ),
        [
            (1, "done", None, 1, 1, 1),
            (2, "done", None, 2, 0, 0),
            (3, "refused", "there is no bucket at s3://absent", None, None, None),
            (4, "refused", "no_region", None, None, None),
        ],
    )
    assert [stores[name].contents() for name in "abc"] == [
        plain(k2=b"a"),
        *[plain(k1=b"a", k2=b"b")] * 2,
    ]
