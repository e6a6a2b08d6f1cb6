-- uses: ledger_days, dispute_timeline
WITH sampled AS (
    SELECT
        state_date, party_type, party_name,
        count(*) AS disputes,
        coalesce(round(decimal_division(
            round(sum(if(status = 'Refunded', sum_usd, 0)), 2)::DECIMAL(18, 2),
            nullif(round(sum(if(status IN ('Refunded', 'Not refunded'), sum_usd, 0)), 2), 0)::DECIMAL(18, 2),
            20), 3), 0) AS share
    FROM ledger_days
    JOIN dispute_timeline ON valid_from <= state_date AND state_date < valid_to
    WHERE is_active AND sum_usd IS NOT NULL
    GROUP BY ALL
)
SELECT
    state_date, party_type, party_name, disputes,
    share::DECIMAL(9, 3) AS rate,
    1.96 * sqrt(abs(share * (1 - share))::DOUBLE / disputes) AS margin
FROM sampled
WHERE disputes > 30 AND share BETWEEN 0 AND 1 AND margin < 0.1
