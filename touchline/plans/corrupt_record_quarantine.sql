SELECT seq, topic, partition_no, log_offset, msg_key, msg_value, reason FROM judged_records WHERE reason IS NOT NULL
