SELECT seq, envelope,
       CASE WHEN envelope IS NULL THEN 'null_envelope'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.source') IS DISTINCT FROM 'OBJECT' THEN 'no_source'
            WHEN (doc ->> '$.source.schema') IS DISTINCT FROM 'public' THEN NULL
            WHEN (doc ->> '$.source.table') IS DISTINCT FROM 'offer_rules' THEN NULL
            WHEN coalesce(doc ->> '$.op', '') NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
            WHEN seq NOT IN (SELECT seq FROM captured_rules) THEN 'bad_image' END AS reason
FROM envelopes JOIN (SELECT DISTINCT seq, envelope FROM db_changes) USING (seq)
WHERE reason IS NOT NULL
