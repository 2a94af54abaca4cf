-- The segments of the stored member list, with or without members.
SELECT DISTINCT ps_name, segment_id FROM memberships
