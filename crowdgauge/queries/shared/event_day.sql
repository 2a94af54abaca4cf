-- An expression: the UTC date of `time`.
(DATE '1970-01-01' + TRY_CAST(floor(time / 86400) AS INTEGER))
