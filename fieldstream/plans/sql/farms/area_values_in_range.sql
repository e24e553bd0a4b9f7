WITH $index_values
SELECT * FROM index_values WHERE value_date BETWEEN DATE '2024-12-15' AND DATE '2024-12-31'
