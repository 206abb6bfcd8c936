SELECT event_id, row_number() OVER (ORDER BY pairs DESC, event_id)::INT AS match_rank, events, pairs AS candidates,
       peak_open_bets, pairs / sum(pairs) OVER () AS work_share
FROM (SELECT event_id, count(*) AS pairs FROM candidates GROUP BY event_id)
JOIN (SELECT event_id, count(*) AS events FROM kept_events GROUP BY event_id) USING (event_id)
JOIN (SELECT event_id, max(open_after) AS peak_open_bets FROM counted_changes GROUP BY event_id) USING (event_id)
QUALIFY match_rank <= 20
