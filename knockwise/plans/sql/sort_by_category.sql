-- Income bands in band-list order, others last.
WITH bands AS (SELECT DISTINCT replace(income_bin, '"', '') AS income_bin FROM person_attributes),
listed AS (
  SELECT * FROM (VALUES ('Less than $20,000', 1), ('$20,000 - $30,000', 2), ('$30,000 - $50,000', 3),
    ('$50,000 - $75,000', 4), ('$75,000 - $100,000', 5), ('$100,000 - $150,000', 6),
    ('Greater than $150,000', 7)) AS t(bin, pos)
)
SELECT b.income_bin FROM bands b LEFT JOIN listed l ON b.income_bin = l.bin
ORDER BY coalesce(l.pos, 999), b.income_bin NULLS FIRST
