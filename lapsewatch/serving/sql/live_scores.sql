-- uses: deployed_tiers
SELECT * EXCLUDE (window_name) FROM deployed_tiers WHERE window_name = 'test'
