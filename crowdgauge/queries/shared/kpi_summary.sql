-- A select list: the three KPIs over one `value` per active member. The mean is taken to whole
-- cents by hand, because DuckDB divides decimals as doubles.
count(*) AS uniques,
round(sum(value), 2)::DOUBLE AS total,
sign(sum(value)) * floor((200 * abs(sum(value)) + count(value)) / (2 * count(value))) / 100
    AS average
