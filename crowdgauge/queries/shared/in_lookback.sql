-- A predicate: the twenty months before the run of 2025-04-01 07:00 UTC.
(time >= epoch(TIMESTAMP '2023-08-01') AND time < epoch(TIMESTAMP '2025-04-01 07:00:00'))
