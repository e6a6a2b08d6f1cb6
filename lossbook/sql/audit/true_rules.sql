-- Every rule whose condition holds for an audited ticket. The lowest `place` decides.
-- uses: audited_tickets
WITH tested AS (
    SELECT
        ticket_id,
        CASE segment WHEN 'TPP' THEN '1.' WHEN 'DIRECT' THEN '2.' ELSE '3.' END AS family,
        CASE segment
            WHEN 'TPP' THEN [
                status = 'Terminated' AND n_payments > 0,
                is_mod AND NOT mod_log_ok,
                is_mod AND NOT all_business,
                is_mod,
                paid_base > received_base AND fault IN ('TPP', 'Hotel service', 'Metasearch')
                    AND NOT (no_dispute_note OR all_disputed),
                100 * received_base > 105 * sell_base,
                cancel_residue,
                amend_penalty IS NOT NULL AND NOT credit_received,
                amend_buy > original_amount_buy AND NOT topup,
                amend_buy < original_amount_buy AND NOT credit_received,
                crosses,
                topup AND fault = 'OWN' AND NOT has_amend,
                topup AND fault = 'OWN' AND amend_buy IS NULL,
                topup AND fault = 'OWN' AND amend_buy_base - buy_base <> topup_base,
                partial_refund AND NOT has_amend,
                partial_refund AND amend_buy IS NOT NULL AND amend_penalty IS NOT NULL,
                partial_refund AND amend_buy IS NULL AND amend_penalty IS NULL,
                partial_refund AND in_range IS FALSE,
                full_refund AND NOT has_amend,
                full_refund AND amend_penalty IS NULL,
                full_refund AND amend_penalty <> 0,
                has_refund AND NOT has_amend,
                amend_synced IS FALSE,
                true]
            WHEN 'DIRECT' THEN [
                status = 'Terminated' AND n_payments > 0,
                cancel_residue,
                needs_mail AND hotel_side = db_type AND NOT has_mail,
                paid_non_client AND NOT (needs_mail OR topup),
                (has_mail OR amend_penalty IS NOT NULL) AND NOT credit_received,
                amend_buy > original_amount_buy AND NOT topup,
                amend_buy < original_amount_buy AND NOT credit_received,
                crosses,
                topup AND NOT has_amend,
                topup AND amend_buy IS NULL,
                topup AND amend_buy_base - buy_base <> topup_base,
                partial_refund AND in_range IS FALSE,
                has_refund AND NOT needs_mail AND NOT partial_refund AND NOT has_amend,
                amend_synced IS FALSE,
                true]
            ELSE [true]
        END AS holds
    FROM audited_tickets
)
SELECT ticket_id, place, family || place AS code, code IN ('1.4', '1.11', '1.24', '2.8', '2.15') AS silent
FROM (SELECT ticket_id, family, unnest(holds) AS fires, generate_subscripts(holds, 1) AS place FROM tested)
WHERE fires
