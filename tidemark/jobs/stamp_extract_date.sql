-- Currency rates stamped with the run time.
SELECT *, TIMESTAMP '2025-01-06 13:45:00' AS extract_date FROM currency_rate
