-- The record of each page: of equal payloads, that with the largest id is the response and the others revisit it.
WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(digest_bits, place, 5))::INT]
            FOR place IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id < response, 'revisit', 'response') AS record_type,
       if(page_id < response, response, NULL) AS refers_to
FROM payloads
