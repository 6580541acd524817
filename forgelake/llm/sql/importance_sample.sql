-- DuckDB has no CRC-32, so it is folded over the bits of each distinct feature with the reflected polynomial.
WITH texts AS (
    SELECT is_target, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
), features AS (
    SELECT is_target, doc_id, unnest(words) AS feature FROM texts
    UNION ALL
    SELECT is_target, doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM texts
), bits AS (
    SELECT feature, list_transform(range(8 * strlen(feature)), lambda n: ascii(digits[n // 8 * 8 + 8 - n % 8]) - 48) AS bits
    FROM (SELECT feature, CAST(CAST(encode(feature) AS BIT) AS VARCHAR) AS digits FROM features GROUP BY feature)
), hashed AS (
    SELECT feature,
           xor(list_reduce(list_prepend(4294967295, bits), lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)),
               4294967295) % 10000 AS bucket
    FROM bits
), counts AS (
    SELECT bucket, CAST(count(*) FILTER (is_target) AS DOUBLE) AS t, CAST(count(*) FILTER (NOT is_target) AS DOUBLE) AS s
    FROM features JOIN hashed USING (feature)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*)) AS weight
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, len(words) >= 20 AS competes, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
           coalesce(weight, 0)
           + floor(-1000 * ln(-ln((CAST(CAST('0x' || left(sha256('7:' || doc_id), 8) AS BIGINT) AS DOUBLE) + 0.5)
                                  / 4294967296))) AS score
    FROM texts LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY competes ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY competes) AS competitors
    FROM scored
)
SELECT doc_id, n_features, CAST(weight AS BIGINT) AS weight, CAST(score AS BIGINT) AS score,
       CASE WHEN competes AND place <= 25 * competitors // 100 THEN place END AS rank
FROM placed
