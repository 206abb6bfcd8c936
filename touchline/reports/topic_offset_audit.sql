WITH placed AS (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS step,
           count(DISTINCT partition_no) OVER (PARTITION BY topic, msg_key) AS homes
    FROM topic_records
)
SELECT topic, partition_no, count(*) AS stored_rows, count(*) - count(DISTINCT seq) AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       count(DISTINCT seq) FILTER (msg_key IS NULL) AS null_keys,
       count(DISTINCT msg_key) FILTER (homes > 1) AS split_keys
FROM placed
GROUP BY topic, partition_no
