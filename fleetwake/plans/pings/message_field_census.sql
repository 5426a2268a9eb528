-- uses: topic
WITH documents AS (
    SELECT seq, received_at,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            THEN msg_value ELSE '{}' END AS doc
    FROM topic
), parents AS (
    SELECT seq, received_at, field.key AS field_path, field.type AS kind, field.value AS content
    FROM documents, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY seq, field.key ORDER BY field.id DESC) = 1
), children AS (
    SELECT received_at, field_path || '.' || field.key, field.type
    FROM (SELECT * FROM parents WHERE kind = 'OBJECT'), json_each(content) AS field
    QUALIFY row_number() OVER (PARTITION BY seq, field_path, field.key ORDER BY field.id DESC) = 1
)
SELECT field_path,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, field_path, kind FROM parents UNION ALL SELECT * FROM children)
GROUP BY ALL
