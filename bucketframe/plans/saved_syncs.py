"""Run a table of saved sync rules between buckets on any provider."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, struct

from bucketframe.functions.styles import DEFAULT_STYLE
from bucketframe.operators.rules import select_non_conflicting_rules, validate_rules
from bucketframe.plans.run import JobFailed, JobOptions
from bucketframe.plans.sync import sync_buckets
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import Bucket, BucketError
from bucketframe.sources.catalog import cloud_bucket
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.scratch import materialize, new_folder_path, create_local_table

log = logging.getLogger(__name__)

# Maps each result column to the report counter that populates it.
_COUNTER_BY_COLUMN = {
    "n_origin": "n_origin",
    "n_dest": "n_dest",
    "n_missing": "n_missing",
    "n_copied": "copy_ok",
    "n_deleted": "delete_ok",
    "n_conflicts": "delete_conflict",
}
_RESULT_SCHEMA = "rule_id long, outcome string, problem string, " + ", ".join(
    f"{name} long" for name in _COUNTER_BY_COLUMN
)


def run_saved_syncs(
    rules: DataFrame,
    configs: DataFrame,
    options: JobOptions = JobOptions(),
    *,
    connect: Callable[[SparkSession, Endpoint, str], Bucket] = cloud_bucket,
    max_parallel: int = 8,
) -> DataFrame:
    """Run every rule that passes `validate_rules`, and return each rule's `outcome` and counts.

    Rules that share a bucket run sequentially in ID order, because a migration must see the changes
    made by earlier rules. Other rules run concurrently, in waves of up to `max_parallel`. A rejected or
    failed rule does not stop the rest. `configs` may include a `secret_env` column; see `Endpoint`.
    """
    spark = rules.sparkSession
    endpoint_columns = [
        name for name in Endpoint.__dataclass_fields__ if name in configs.columns
    ]
    validated_df = validate_rules(rules, configs)
    for side in ("origin", "dest"):
        endpoints_df = configs.select(
            col("bucket_name").alias(f"{side}_bucket"),
            struct(*endpoint_columns).alias(side),
        )
        validated_df = validated_df.join(endpoints_df, f"{side}_bucket", "left")

    def run_rule(rule: Row) -> tuple:
        rule_options = replace(options, style=rule.prefix_style or DEFAULT_STYLE)
        origin_endpoint = Endpoint(**rule.origin.asDict())
        dest_endpoint = Endpoint(**rule.dest.asDict())
        try:
            origin = connect(spark, origin_endpoint, rule.origin_bucket)
            dest = connect(spark, dest_endpoint, rule.dest_bucket)
            report = sync_buckets(
                origin, dest, rule_options, delete=bool(rule.delete_origin)
            )
        except BucketError as error:
            log.error("rule %d was refused: %s", rule.rule_id, error)
            return rule.rule_id, "refused", str(error)
        except JobFailed as error:
            report = error.report
        except Exception as error:
            error_message = dest_endpoint.redact(
                origin_endpoint.redact(f"{type(error).__name__}: {error}")
            )
            log.error("rule %d failed: %s", rule.rule_id, error_message)
            return rule.rule_id, "failed", error_message
        outcome = (
            ("failed", f"see {report.folder}") if report.n_failed else ("done", None)
        )
        return (
            rule.rule_id,
            *outcome,
            *(
                report.counts[counter_name]
                for counter_name in _COUNTER_BY_COLUMN.values()
            ),
        )

    validated_df = materialize(validated_df, "checked-rules")
    outcomes = BatchTable(
        spark, new_folder_path(spark, "saved-syncs", options.work_dir), _RESULT_SCHEMA
    )
    outcomes.append(
        validated_df.where("problem IS NOT NULL").withColumn("outcome", lit("refused"))
    )
    with ThreadPoolExecutor(max_parallel) as pool:
        while True:
            runnable_df = select_non_conflicting_rules(
                validated_df.join(outcomes.rows(), "rule_id", "left_anti")
            )
            if not (wave := runnable_df.orderBy("rule_id").take(max_parallel)):
                return outcomes.rows().drop("batch")
            outcomes.append(
                create_local_table(
                    spark, list(pool.map(run_rule, wave)), _RESULT_SCHEMA
                )
            )
