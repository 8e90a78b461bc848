WITH shares AS (
    SELECT feed, date_trunc('week', received_at)::DATE AS week_start, label_name, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY feed, week_start) AS share
    FROM labelled_rows JOIN deliveries USING (delivery_id)
    GROUP BY feed, week_start, label_name
)
SELECT feed, week_start, sum(this.n)::BIGINT AS row_count,
    sum(abs(coalesce(this.share, 0) - coalesce(previous.share, 0))) / 2 AS drift,
    count(*) FILTER (previous.n IS NULL) AS new_labels
FROM shares this
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM shares) previous
    USING (feed, week_start, label_name)
GROUP BY feed, week_start
HAVING count(this.n) > 0 AND count(previous.n) > 0
