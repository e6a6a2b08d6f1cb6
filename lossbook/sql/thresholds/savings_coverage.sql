-- uses: savings_dataset, bucketed_tickets
WITH savings AS (
    SELECT
        bucket,
        s.losses,
        unnest(['mail', 'dispute', 'ora']) AS kind,
        unnest([mail_count, dispute_count, ora_count]) AS counted,
        unnest([mail_sum, dispute_sum, ora_sum]) AS saved
    FROM savings_dataset s
    JOIN bucketed_tickets USING (ticket_id)
),
kinds AS (
    SELECT kind, nullif(sum(saved), 0) AS overall, coalesce(sum(saved) FILTER (losses < 500), 0) AS lost
    FROM savings
    GROUP BY kind
)
SELECT
    kind,
    bucket,
    sum(counted)::BIGINT AS events,
    coalesce(sum(saved), 0)::DECIMAL(30, 2) AS amount,
    amount / overall AS amount_share,
    lost / overall AS lost_share
FROM savings
JOIN kinds USING (kind)
GROUP BY kind, bucket, overall, lost
