SELECT 'prime' AS rule_name, ps_id, profile_id, alt_id FROM profiles
WHERE (tier = 'gold' OR tier = 'platinum' OR score >= 80) AND age >= 25 AND age <= 54
UNION SELECT 'not_basic', ps_id, profile_id, alt_id FROM profiles
WHERE tier != 'bronze' OR score >= 50
UNION SELECT 'unplaced_gardeners', ps_id, profile_id, alt_id FROM profiles
WHERE area IS NULL AND list_contains(interests, 'garden')
