-- uses: payment_versions
SELECT row_version_id, payment_id, ticket_id, modified_by_id, modified_dt, is_active, paid_value AS paid_base
FROM payment_versions
QUALIFY is_dispute AND lag(is_dispute) OVER (PARTITION BY payment_id ORDER BY modified_dt, row_version_id) IS NOT TRUE
