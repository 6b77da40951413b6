"""List, sync, migrate, empty and fill object-store buckets with Spark, and analyse the results."""

import sys

from pyspark import cloudpickle

from bucketframe.operators.parts import Splitting
from bucketframe.plans.audit import audit_bucket
from bucketframe.plans.empty import empty_bucket
from bucketframe.plans.export import export_bucket
from bucketframe.plans.fill import fill_bucket, fill_like
from bucketframe.plans.listing import list_bucket, list_to_shards, list_with_progress
from bucketframe.plans.objects import (
    copy_objects,
    delete_objects,
    read_objects,
    write_objects,
)
from bucketframe.plans.parts import copy_in_parts
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, Report
from bucketframe.plans.saved_syncs import run_saved_syncs
from bucketframe.plans.sync import (
    MigrationUnfinished,
    migrate_live_bucket,
    mirror_bucket,
    mirror_keys,
    sync_buckets,
)
from bucketframe.plans.write_log import WriteLogSync
from bucketframe.sources.bucket import Bucket, BucketError
from bucketframe.sources.catalog import open_bucket
from bucketframe.sources.digest_store import DigestStore
from bucketframe.sources.table_bucket import TableBucket

__version__ = "0.1.0"

__all__ = [
    "Bucket",
    "BucketError",
    "DigestStore",
    "JobFailed",
    "JobOptions",
    "JobStopped",
    "MigrationUnfinished",
    "Report",
    "Splitting",
    "TableBucket",
    "WriteLogSync",
    "audit_bucket",
    "copy_in_parts",
    "copy_objects",
    "delete_objects",
    "empty_bucket",
    "export_bucket",
    "fill_bucket",
    "fill_like",
    "list_bucket",
    "list_to_shards",
    "list_with_progress",
    "migrate_live_bucket",
    "mirror_bucket",
    "mirror_keys",
    "open_bucket",
    "read_objects",
    "run_saved_syncs",
    "sync_buckets",
    "write_objects",
]

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
