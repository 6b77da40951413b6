SELECT e.*, r.run_id IS NOT NULL AS known_run, r.job_name, r.bucket_name, r.dest_bucket, r.dry_run,
       r.launched_at, r.ended_at,
       coalesce(CASE WHEN action_type = 'copy' THEN r.dest_bucket END, r.bucket_name) AS target_bucket
FROM (SELECT DISTINCT * FROM transfer_log) e LEFT JOIN job_runs r ON r.run_id = e.run_id
