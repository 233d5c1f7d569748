-- Sale ids on more than one row, with their row count and distinct-row count.
SELECT sale_id, count(*) AS copies,
       count(DISTINCT struct_pack(date, region, suburb, property_type, price_zar, sq_meters,
                                  source_file, landed_at)) AS versions
FROM property_sales
GROUP BY sale_id
HAVING count(*) > 1
