WITH newest AS (
    SELECT customer_id, reply_id, regexp_replace(reply_text, '^\s+|\s+$', '', 'g') AS stripped
    FROM rerank_replies
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY replied_at DESC, reply_id DESC) = 1
), unfenced AS (
    SELECT
        *,
        regexp_extract(trim(stripped, '`'), '(?s)\n(.*)', 1) AS body,
        if(stripped LIKE '```%', regexp_replace(body, '(?s)^(.*)```.*$', '\1'), stripped) AS text,
        if(json_valid(text), text, 'null')::JSON AS document
    FROM newest
)
SELECT
    customer_id, reply_id,
    json_type(document) = 'ARRAY' AS readable,
    list_transform(
        list_filter(json_extract(document, '$[*]'), lambda x: json_type(x) = 'VARCHAR'),
        lambda x: json_extract_string(x, '$')
    ) AS reply_codes
FROM unfenced
