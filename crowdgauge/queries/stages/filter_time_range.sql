SELECT * EXCLUDE (loaded_at) FROM purchases
WHERE time >= epoch(DATE '2020-11-01') AND time < epoch(DATE '2222-02-02')
