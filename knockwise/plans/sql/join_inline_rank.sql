-- Each income band in the data with its 0-based position in the band list.
WITH bands AS (SELECT DISTINCT replace(income_bin, '"', '') AS income_bin FROM person_attributes),
listed AS (
  SELECT * FROM (VALUES ('Less than $20,000', 0), ('$20,000 - $30,000', 1), ('$30,000 - $50,000', 2),
    ('$50,000 - $75,000', 3), ('$75,000 - $100,000', 4), ('$100,000 - $150,000', 5),
    ('Greater than $150,000', 6)) AS t(bin, pos)
)
SELECT b.income_bin, l.pos FROM bands b LEFT JOIN listed l ON b.income_bin = l.bin
