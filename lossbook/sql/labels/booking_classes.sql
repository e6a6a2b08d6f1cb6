SELECT
    item_id,
    CASE
        WHEN supplier_id ILIKE '%dir%' OR supplier_id ILIKE '%drx%' THEN 'DIRECT'
        WHEN supplier_kind IN ('Chain', 'Switch') THEN 'SWITCH'
        ELSE 'TPP'
    END AS segment,
    if(country IN ('Veldora', 'Karsia'), 'ru', 'global') AS hotel_side,
    CASE perimeter
        WHEN 'ru' THEN if(
            supplier_id IS NULL OR supplier_id IN ('HMA', 'HMB', 'HMC')
                OR supplier_id IN ('DIR', 'DRX') AND (hotel_side = 'ru' OR country IS NULL),
            'r2r', 'r2i')
        WHEN 'global' THEN if(
            supplier_id IN ('XPG', 'HMA', 'HMB', 'HMC') OR supplier_id IN ('DIR', 'DRX') AND hotel_side = 'ru',
            'i2r', 'i2i')
    END AS route,
    if(brand_name = 'whitelabel', 'B2C Ru', brand_name) AS brand,
    CASE WHEN booking_source ILIKE '%api%' THEN 'api' WHEN booking_source IS NOT NULL THEN 'retail' END AS channel,
    CASE
        WHEN brand IN ('B2C Ru', 'B2C Int', 'CTM Ru', 'CTM Int') THEN brand
        WHEN brand IN ('B2A Ru', 'B2A Int') AND channel = 'api' THEN brand || ' API'
        WHEN brand IN ('B2A Ru', 'B2A Int') AND channel = 'retail' THEN brand || ' Retail'
        ELSE 'Other'
    END AS brand_label
FROM bookings
