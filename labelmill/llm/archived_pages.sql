WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four letters of base 32.
       array_to_string(list_transform(range(32), lambda letter: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           (('0x' || substr(hex, letter // 4 * 5 + 1, 5))::BIGINT >> (15 - letter % 4 * 5) & 31) + 1,
           1)), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
