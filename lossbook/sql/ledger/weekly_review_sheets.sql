-- uses: weekly_new_losses, closed_extract, zero_loss_extract, described_tickets
WITH listed AS (
    SELECT 'Main' AS folder, week_start AS monday, ticket_id, state_date, 1 AS counter, losses, adj_losses
    FROM weekly_new_losses
    UNION ALL
    SELECT 'Closed', closed_week, ticket_id, state_date, min_weekly_change_counter, losses, adj_losses
    FROM closed_extract
    UNION ALL
    SELECT 'zero_losses', week_start, ticket_id, state_date, 1, losses, adj_losses FROM zero_loss_extract
)
SELECT
    folder,
    concat_ws('_', monday, monday + 6, 'weekly.csv') AS file_name,
    ticket_id, state_date,
    counter AS min_weekly_change_counter,
    losses::DECIMAL(30, 2) AS losses,
    adj_losses::DECIMAL(30, 2) AS adj_losses,
    nullif(category, '') AS category, nullif(owner, '') AS owner, nullif(team_name, '') AS team_name,
    ticket_link, db_type,
    created_dt::DATE AS created_date,
    nullif(ticket_type, '') AS ticket_type, nullif(subtype, '') AS subtype, nullif(cause, '') AS cause,
    nullif(cause_comment, '') AS cause_comment,
    order_id,
    (SELECT nullif(b.status, '') FROM bookings b WHERE b.item_id = order_item_id) AS booking_status,
    nullif(if(folder = 'Main', upper(supplier_id), supplier_id), '') AS supplier_id,
    nullif(country, '') AS country, nullif(contract_name, '') AS contract_name,
    nullif(partner_region, '') AS partner_region, nullif(perimeter, '') AS perimeter, nullif(brand, '') AS brand,
    channel, route,
    if(supplier_id = 'XPG' AND regexp_full_match(external_id, '[0-9]{1,18}'), external_id, NULL)::BIGINT AS external_id
FROM listed
JOIN described_tickets USING (ticket_id)
