-- Every bookable listing is scored for every guest.
WITH listings AS (
    SELECT property_id, lower(city) AS city, NOT is_deleted AND status IS DISTINCT FROM 'inactive' AS is_bookable
    FROM $keyed_versions
    WHERE is_current
), visits AS (
    SELECT guest_id, property_id, city, max(check_in_date) AS last_stay
    FROM $stays JOIN listings USING (property_id)
    WHERE guest_id IS NOT NULL
    GROUP BY ALL
), homes AS (
    SELECT DISTINCT ON (guest_id) guest_id, city AS home
    FROM visits
    WHERE city IS NOT NULL
    GROUP BY guest_id, city
    ORDER BY count(*) DESC, max(last_stay) DESC NULLS LAST, city DESC
), trips AS MATERIALIZED (
    SELECT *, lead(property_id) OVER (PARTITION BY guest_id ORDER BY last_stay NULLS FIRST, property_id) AS next
    FROM visits LEFT JOIN homes USING (guest_id)
), steps AS MATERIALIZED (
    SELECT home, unnest([property_id, next]) AS source, unnest([next, property_id]) AS target
    FROM trips WHERE next IS NOT NULL
), links AS MATERIALIZED (
    SELECT source, target, count(*) AS links, sum(count(*)) OVER (PARTITION BY source) AS degree
    FROM steps GROUP BY source, target
), tastes AS MATERIALIZED (
    SELECT peer_city, property_id, count(*) AS peers, sum(count(*)) OVER (PARTITION BY peer_city) AS peer_visits
    FROM (SELECT home AS peer_city, property_id FROM trips WHERE home IS NOT NULL
          UNION ALL SELECT NULL, property_id FROM trips)
    SEMI JOIN (FROM listings WHERE is_bookable) USING (property_id)
    GROUP BY peer_city, property_id
), fitted AS MATERIALIZED (
    SELECT strength
    FROM (SELECT 4 ** unnest(range(9)) AS strength)
    LEFT JOIN (
        FROM steps JOIN links USING (source, target)
        JOIN tastes ON property_id = target AND peer_city IS NOT DISTINCT FROM home
    ) ON true
    GROUP BY strength
    ORDER BY sum(ln((links - 1 + strength * (peers - 0.5) / peer_visits) / (degree - 1 + strength))) DESC, strength DESC
    LIMIT 1
), starts AS (
    SELECT guest_id, property_id AS source, 1 / (coalesce(degree, 0) + strength) AS weight,
           sum(strength / (coalesce(degree, 0) + strength)) OVER (PARTITION BY guest_id) AS to_peers
    FROM trips LEFT JOIN (SELECT DISTINCT source AS property_id, degree FROM links) USING (property_id), fitted
), votes AS (
    SELECT guest_id, target AS property_id, sum(links) AS shared, sum(links * weight / to_peers) AS vote
    FROM starts JOIN links USING (source) GROUP BY ALL
), choices AS (
    FROM (SELECT DISTINCT guest_id FROM raw_bookings WHERE guest_id IS NOT NULL)
    LEFT JOIN homes USING (guest_id)
    CROSS JOIN (FROM listings WHERE is_bookable)
    ANTI JOIN visits USING (guest_id, property_id)
    LEFT JOIN votes USING (guest_id, property_id)
    LEFT JOIN (SELECT property_id, peers AS fans FROM tastes WHERE peer_city IS NULL) USING (property_id)
)
SELECT guest_id, choices.property_id, coalesce(shared, 0) AS shared_stays, home AS peer_city,
       coalesce(peers, 0) AS peer_guests,
       row_number() OVER (
           PARTITION BY guest_id
           ORDER BY round(coalesce(vote, 0) + coalesce(peers / peer_visits, 0), 12) DESC, peers IS NULL,
                    if(peers IS NULL, coalesce(fans, 0), 0) DESC, choices.property_id
       )::INTEGER AS place
FROM choices
LEFT JOIN tastes ON tastes.property_id = choices.property_id AND tastes.peer_city IS NOT DISTINCT FROM home
QUALIFY place <= 5
