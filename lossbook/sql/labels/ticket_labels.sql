-- uses: booking_classes, booking_parties
SELECT
    t.ticket_id,
    CASE
        WHEN t.source IN ('TPP', 'Hotel service', 'Metasearch') AND c.segment = 'DIRECT' THEN 'Wholesaler'
        WHEN t.source IN ('Client', 'Partner', 'Guest') THEN p.unit
        ELSE 'Consolidator'
    END AS business_unit,
    coalesce(regexp_matches(lower(t.owner_team), 'additional|extra|modi'), false) AS is_mod,
    coalesce(
        is_mod AND t.ticket_type = 'Rate discrepancy' AND t.subtype = 'Payment discrepancy'
            AND t.source IN ('Client', 'Partner', 'Guest')
            AND t.cause IN ('Incorrect booking data', 'Autocancel', 'API-integration', 'Duplicate booking'),
        false) AS mod_log_ok,
    CASE WHEN t.source IN ('TPP', 'Hotel service') THEN p.supplier WHEN t.source = 'Metasearch' THEN p.site END
        AS responsible_party
FROM tickets t
JOIN booking_classes c ON c.item_id = t.order_item_id
JOIN booking_parties p ON p.item_id = t.order_item_id
