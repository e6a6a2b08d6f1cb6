-- The routes are stated for the causes that occur in the sample warehouse.
-- uses: described_tickets
WITH routed AS (
    SELECT
        *,
        subtype IN ('Request', 'Incident', 'Client service (phone/mail/chat)') AS known_subtype,
        if(unit = 'B2C', 'Guest', 'Partner') AS customer,
        CASE
            WHEN ticket_type = 'Product complaint' THEN CASE
                WHEN cause IN ('No requested service', 'Other') THEN customer
                WHEN cause = 'Guest mistake' THEN 'Guest'
                WHEN cause IN ('Technical problems', 'Process problem') THEN 'Product'
                WHEN cause = 'Review problem' THEN 'Supply' END
            WHEN (ticket_type = 'Service complaint' AND known_subtype) IS NOT TRUE THEN NULL
            WHEN source = 'OPS Support' THEN CASE
                WHEN cause IN ('SLA violation', 'Other') THEN 'Workflow'
                WHEN cause = 'Delay in refund' AND subtype IN ('Request', 'Incident') THEN 'Workflow' END
            WHEN source = 'Client processes' THEN CASE
                WHEN cause IN ('No response', 'Other') THEN customer
                WHEN cause = 'Unsatisfied with outcome' AND subtype = 'Request' THEN customer
                WHEN cause = 'Not enough compensation' AND subtype = 'Incident' THEN 'TPP' END
            WHEN source = '3rd parties (tpp, hotel, etc)' THEN CASE
                WHEN cause = 'Other' THEN customer
                WHEN cause IN ('Long resolution (TPP/hotel)', 'Unsatisfied with outcome') AND subtype = 'Request'
                    THEN customer
                WHEN cause = 'Long resolution (TPP/hotel)' AND subtype = 'Incident' THEN 'TPP' END
        END AS party
    FROM described_tickets
    WHERE category = 'Complaint'
)
SELECT
    ticket_id, ticket_type, subtype, source, cause, brand,
    coalesce(party || ' (Complaint)', source) AS problem_source,
    problem_source IS DISTINCT FROM source AS remapped
FROM routed
