WITH drafts AS (
    SELECT seq AS draft_seq, cells[1] AS event_type, reals[2]::FLOAT::DOUBLE AS min_stake, cells[3] AS reward,
           lower(cells[4]) = 'true' AS active
    FROM feed_numbers
    WHERE topic = 'rule_drafts' AND len(cells) >= 4 AND reals[2] IS NOT NULL
)
SELECT draft_seq, event_type, min_stake, reward, active, count(stake) AS candidates,
       count(stake) FILTER (active AND (stake >= min_stake OR isnan(min_stake))) AS offers
FROM drafts LEFT JOIN candidates USING (event_type)
GROUP BY 1, 2, 3, 4, 5
