SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hex digits make four of base32.
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex_digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) % 32
    ]), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
