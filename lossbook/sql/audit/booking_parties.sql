-- The business unit of each booking's brand, and the metasearch site that brought it.
SELECT
    item_id,
    CASE
        WHEN brand_name IN ('B2A Ru', 'B2A Int') THEN 'B2A'
        WHEN brand_name IN ('B2C Ru', 'B2C Int', 'whitelabel') THEN 'B2C'
        WHEN brand_name IN ('CTM Ru', 'CTM Int') THEN 'CTM'
        ELSE 'unknown'
    END AS unit,
    CASE WHEN contains(level_2, 'metasearch') THEN coalesce(
        list_filter(['mq', 'zolvia', 'quentra', 'brivako', 'yundo', 'kelmak'], lambda s: contains(level_3, s))[1],
        'other')
    END AS site,
    lower(supplier_id) AS supplier
FROM bookings
