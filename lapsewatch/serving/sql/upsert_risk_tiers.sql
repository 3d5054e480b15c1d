-- uses: deployed_tiers
SELECT
    held.*,
    earlier.risk_tier AS previous_tier,
    CASE
        WHEN held.window_name = 'val' THEN 'kept'
        WHEN earlier.risk_tier IS NULL THEN 'inserted'
        WHEN earlier.risk_tier = held.risk_tier THEN 'same_tier'
        ELSE 'moved'
    END AS change_kind
FROM (
    FROM deployed_tiers
    WHERE window_name IN ('val', 'test')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY window_name = 'val') = 1
) held
LEFT JOIN (FROM deployed_tiers WHERE window_name = 'val') earlier USING (customer_id)
