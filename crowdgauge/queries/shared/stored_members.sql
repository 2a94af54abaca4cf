-- The distinct members of each segment in the stored member list.
SELECT DISTINCT ps_name, segment_id, profile_id FROM memberships WHERE profile_id IS NOT NULL
