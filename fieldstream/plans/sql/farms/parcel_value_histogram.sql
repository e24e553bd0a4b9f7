WITH $index_values,
classed AS (
    SELECT area_id, value_date, index_value, unnest(['bare', 'weak', 'fair', 'strong']) AS label,
           unnest([0, 0.25, 0.5, 0.75])::DOUBLE AS lower_edge, unnest([0.25, 0.5, 0.75, 1])::DOUBLE AS upper_edge
    FROM index_values JOIN parcels USING (area_id, parcel_id) WHERE active AND product_name = 'ndvi'
)
SELECT area_id, value_date, label, lower_edge, upper_edge,
       count(*) FILTER (index_value >= lower_edge AND index_value < upper_edge) AS parcel_count
FROM classed GROUP BY 1, 2, 3, 4, 5
