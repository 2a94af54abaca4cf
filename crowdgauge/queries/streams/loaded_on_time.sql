-- A predicate: the row was loaded within 72 hours after it happened.
(epoch_us(loaded_at) - time::HUGEINT * 1000000 BETWEEN 0 AND 72 * 3600 * 1000000::BIGINT)
