SELECT * FROM daily_fields WHERE NOT (iy BETWEEN 0 AND 239 AND ix BETWEEN 0 AND 299)
