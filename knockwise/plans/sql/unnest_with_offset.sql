-- Band-list positions of the income bands found in the data.
WITH listed AS (
  SELECT unnest(generate_series(0, 6)) AS pos,
         unnest(['Less than $20,000', '$20,000 - $30,000', '$30,000 - $50,000', '$50,000 - $75,000',
                 '$75,000 - $100,000', '$100,000 - $150,000', 'Greater than $150,000']) AS income_bin
)
SELECT CAST(l.pos AS INTEGER) AS pos, l.income_bin
FROM listed l JOIN (SELECT DISTINCT replace(income_bin, '"', '') AS income_bin FROM person_attributes) b
  ON l.income_bin = b.income_bin
