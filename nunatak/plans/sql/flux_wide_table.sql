WITH lines AS (SELECT * FROM flux_sheets WHERE line BETWEEN 1 AND 19), unpiv AS (
    SELECT l.sheet, l.basin_id, l.line, l.sector, CAST(u.year AS INTEGER) AS year, u.val, u.sigma
    FROM lines l, LATERAL (VALUES (1995, y1995, s1995), (1996, y1996, s1996), (1997, y1997, s1997), (1998, y1998, s1998), (1999, y1999, s1999), (2000, y2000, s2000), (2001, y2001, s2001), (2002, y2002, s2002), (2003, y2003, s2003), (2004, y2004, s2004), (2005, y2005, s2005), (2006, y2006, s2006), (2007, y2007, s2007), (2008, y2008, s2008), (2009, y2009, s2009), (2010, y2010, s2010), (2011, y2011, s2011), (2012, y2012, s2012), (2013, y2013, s2013), (2014, y2014, s2014), (2015, y2015, s2015)) u(year, val, sigma)
), grp AS (
    SELECT sheet, basin_id, CAST(floor(sector) AS INTEGER) AS sector_group, year,
           sum(val) AS val, sqrt(sum(sigma * sigma)) AS sigma, count(*) AS n_lines
    FROM unpiv GROUP BY ALL
), c AS (SELECT * FROM grp WHERE sheet = 'calving')
SELECT c.basin_id, c.sector_group, c.year, c.val AS calving, c.sigma AS calving_sigma,
       s1.val AS smb_ds, s1.sigma AS smb_ds_sigma, s2.val AS dvol_ds, s2.sigma AS dvol_ds_sigma,
       s3.val AS discharge, s3.sigma AS discharge_sigma, s4.val AS smb, s4.sigma AS smb_sigma,
       s5.val AS melt, s5.sigma AS melt_sigma
FROM c
LEFT JOIN grp s1 ON s1.sheet = 'smb_ds' AND s1.basin_id = c.basin_id AND s1.sector_group IS NOT DISTINCT FROM c.sector_group AND s1.year = c.year
LEFT JOIN grp s2 ON s2.sheet = 'dvol_ds' AND s2.basin_id = c.basin_id AND s2.sector_group IS NOT DISTINCT FROM c.sector_group AND s2.year = c.year
LEFT JOIN grp s3 ON s3.sheet = 'discharge' AND s3.basin_id = c.basin_id AND s3.sector_group IS NOT DISTINCT FROM c.sector_group AND s3.year = c.year
LEFT JOIN grp s4 ON s4.sheet = 'smb' AND s4.basin_id = c.basin_id AND s4.sector_group IS NOT DISTINCT FROM c.sector_group AND s4.year = c.year
LEFT JOIN grp s5 ON s5.sheet = 'melt' AND s5.basin_id = c.basin_id AND s5.sector_group IS NOT DISTINCT FROM c.sector_group AND s5.year = c.year
