date_time BETWEEN TIMESTAMPTZ '2024-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-10-10 23:59:59+00'
