WITH entries AS (
    SELECT spec_id, unnest(CASE WHEN json_valid(spec_json) THEN json_extract(spec_json, '$[*]') END) AS entry
    FROM record_specs
), stated_once AS (
    SELECT spec_id, entry ->> 'name' AS name, any_value(entry) AS entry FROM entries GROUP BY 1, 2 HAVING count(*) = 1
), rules AS (
    SELECT
        spec_id, actor.entry -> 'dist' AS dist, CAST(place.entry ->> 'milesFrom' AS DOUBLE) AS miles,
        CAST(split_part(place.entry ->> 'near', ',', 1) AS DOUBLE) AS centre_north,
        CAST(split_part(place.entry ->> 'near', ',', 2) AS DOUBLE) AS centre_east
    FROM stated_once AS actor JOIN stated_once AS place USING (spec_id)
    WHERE actor.name = 'actor' AND place.name = 'location'
        AND (actor.entry ->> 'dist') IS NOT NULL AND (place.entry ->> 'near') IS NOT NULL AND miles IS NOT NULL
), judged AS (
    SELECT
        producer_id, spec_id,
        NOT coalesce(CAST(dist AS MAP(VARCHAR, DOUBLE))[actor] > 0, false) AS wrong_actor,
        north IS NULL AS unplaced,
        coalesce(miles < 2 * 3958.8 * asin(sqrt(
            sin(radians(north - centre_north) / 2) ^ 2
            + cos(radians(north)) * cos(radians(centre_north)) * sin(radians(east - centre_east) / 2) ^ 2
        )), false) AS too_far
    FROM (SELECT DISTINCT message_id, producer_id, actor FROM raw_events)
    JOIN producers USING (producer_id)
    JOIN rules USING (spec_id)
    LEFT JOIN ${placed_messages} USING (message_id)
)
SELECT
    producer_id, spec_id, count(*) AS events, count(*) FILTER (wrong_actor) AS wrong_actor,
    count(*) FILTER (unplaced) AS unplaced, count(*) FILTER (too_far) AS too_far,
    count(*) FILTER (NOT (wrong_actor OR unplaced OR too_far)) AS conforming
FROM judged
GROUP BY producer_id, spec_id
