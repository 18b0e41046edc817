WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest FROM payloads
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS is_revisit FROM grouped
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, largest, NULL) AS refers_to
FROM judged
