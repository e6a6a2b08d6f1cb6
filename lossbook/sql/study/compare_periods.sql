-- uses: period_stats
WITH measures AS (
    SELECT
        study,
        nullif(pool, 0)::DOUBLE AS pool_size,
        unnest(range(14)) AS place,
        unnest(['pool', 'checked', 'errors', 'gross_sum', 'gross_avg', 'net_sum', 'net_avg', 'rvi',
            'mails', 'mail_sum', 'mail_avg', 'disputes', 'dispute_sum', 'dispute_avg']) AS metric,
        unnest([pool::DOUBLE, checked, errors, gross_sum, gross_avg, net_sum, net_avg, rvi,
            mails, mail_sum, mail_avg, disputes, dispute_sum, dispute_avg]) AS amount
    FROM period_stats
),
paired AS (
    SELECT
        place, metric, b.amount AS earlier, a.amount AS later, b.pool_size AS earlier_pool, a.pool_size AS later_pool,
        coalesce(later_pool, 0) * earlier / earlier_pool AS expected,
        metric IN ('checked', 'errors', 'mails', 'disputes') AS is_count
    FROM (FROM measures WHERE study = 'before') b
    JOIN (FROM measures WHERE study = 'after') a USING (place, metric)
),
lines(place, kind, metric, before_value, after_value, diff, pct) AS (
    SELECT place, 0, metric, earlier, later, later - earlier, (later - earlier) / nullif(earlier, 0) FROM paired
    UNION ALL
    SELECT place, 1, metric || '_pool_adjusted', NULL, NULL, later - expected, later / nullif(expected, 0) - 1
    FROM paired WHERE is_count
    UNION ALL
    SELECT place, 2, metric || '_share', earlier / earlier_pool, later / later_pool, NULL, NULL
    FROM paired WHERE is_count
)
SELECT row_number() OVER (ORDER BY place, kind)::INTEGER AS line_no, * EXCLUDE (place, kind) FROM lines
