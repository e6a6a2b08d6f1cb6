-- The research tickets whose loss is known, each in its loss range.
-- uses: correction_dataset
WITH edges AS (
    SELECT
        unnest(range(1, 20))::INTEGER AS bucket,
        unnest([NULL, -1000, -100, -50, -30, 0, 0, 100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1500, 5000])
            AS lower_edge
)
SELECT *
FROM correction_dataset
JOIN edges ON bucket = 1 OR losses > lower_edge OR losses = lower_edge AND bucket <> 7
WHERE losses IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY bucket DESC) = 1
