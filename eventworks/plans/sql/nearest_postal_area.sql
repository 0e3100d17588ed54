WITH areas AS (
    SELECT zip, TRY_CAST(latitude AS DOUBLE) AS area_north, TRY_CAST(longitude AS DOUBLE) AS area_east
    FROM postal_areas
    WHERE regexp_full_match(latitude, '[+-]?\d+(\.\d+)?') AND abs(area_north) <= 90
        AND regexp_full_match(longitude, '[+-]?\d+(\.\d+)?') AND abs(area_east) <= 180
), nearest AS (
    SELECT north, east, zip, 2 * 3958.8 * asin(sqrt(least(1,
        sin(radians(north - area_north) / 2) ^ 2
        + cos(radians(north)) * cos(radians(area_north)) * sin(radians(east - area_east) / 2) ^ 2
    ))) AS miles
    FROM (SELECT DISTINCT north, east FROM ${placed_messages})
    JOIN areas ON area_north BETWEEN north - 0.1 AND north + 0.1
    WHERE miles <= 5
    QUALIFY row_number() OVER (PARTITION BY north, east ORDER BY round(miles, 9), zip) = 1
)
SELECT message_id, messages.zip AS given_zip, nearest.zip AS nearest_zip, round(miles, 3) AS miles
FROM ${placed_messages} AS messages LEFT JOIN nearest USING (north, east)
