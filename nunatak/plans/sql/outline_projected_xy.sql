WITH pall AS (
    SELECT poly_id, ring_id, seq,
           11616778.382258004 * pow(tan(pi() / 4 - radians(lat) / 2)
               / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.08181919104281579 / 2),
               0.9063338008475187) AS rho,
           0.9063338008475187 * radians(lon + 19.0) AS theta
    FROM glacier_outlines
), xy AS (
    SELECT poly_id, ring_id, seq, 500000.0 + rho * sin(theta) AS x, 500000.0 + 2982044.2731678737 - rho * cos(theta) AS y FROM pall
)
SELECT poly_id, ring_id, seq, x, y FROM xy
