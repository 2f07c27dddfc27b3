WITH lines AS (SELECT * FROM flux_sheets WHERE line BETWEEN 1 AND 19), unpiv AS (
    SELECT l.sheet, l.basin_id, l.line, l.sector, CAST(u.year AS INTEGER) AS year, u.val, u.sigma
    FROM lines l, LATERAL (VALUES (1995, y1995, s1995), (1996, y1996, s1996), (1997, y1997, s1997), (1998, y1998, s1998), (1999, y1999, s1999), (2000, y2000, s2000), (2001, y2001, s2001), (2002, y2002, s2002), (2003, y2003, s2003), (2004, y2004, s2004), (2005, y2005, s2005), (2006, y2006, s2006), (2007, y2007, s2007), (2008, y2008, s2008), (2009, y2009, s2009), (2010, y2010, s2010), (2011, y2011, s2011), (2012, y2012, s2012), (2013, y2013, s2013), (2014, y2014, s2014), (2015, y2015, s2015)) u(year, val, sigma)
), grp AS (
    SELECT sheet, basin_id, CAST(floor(sector) AS INTEGER) AS sector_group, year,
           sum(val) AS val, sqrt(sum(sigma * sigma)) AS sigma, count(*) AS n_lines
    FROM unpiv GROUP BY ALL
), good AS (
    SELECT *, CASE WHEN NOT isnan(val) AND NOT isnan(sigma) AND sigma > 0 THEN 1 / (sigma * sigma) END AS w FROM grp
), centred AS (
    SELECT *, year - sum(w * year) OVER s / sum(w) OVER s AS dx, sum(w * val) OVER s / sum(w) OVER s AS mean_val
    FROM good WINDOW s AS (PARTITION BY sheet, basin_id, sector_group)
)
SELECT sheet, basin_id, sector_group, count(w) AS n_years,
       CASE WHEN count(w) > 1 THEN sum(w * dx * (val - mean_val)) / sum(w * dx * dx) END AS slope,
       CASE WHEN count(w) > 1 THEN 1 / sqrt(sum(w * dx * dx)) END AS slope_sigma,
       max(mean_val) AS weighted_mean
FROM centred GROUP BY sheet, basin_id, sector_group
