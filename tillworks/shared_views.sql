-- Views of the extracts that the statements in the sql folders build on.
WITH headers AS (
    SELECT DISTINCT *, CAST(sold_at AS DATE) AS business_date,
           CAST(date_trunc('month', sold_at) AS DATE) AS month
    FROM pos_transactions
), lines AS (
    SELECT DISTINCT *, CAST(quantity AS DECIMAL(20, 0)) * unit_price - coalesce(discount, 0) AS net
    FROM pos_lines
), sales AS (
    SELECT lines.* EXCLUDE (posted_at), retail_id, outlet_id, customer_id, sold_at, business_date,
           month, CAST(date_trunc('week', sold_at) AS DATE) AS week_start
    FROM lines JOIN headers USING (transaction_id)
), purchases AS (
    FROM sales WHERE quantity > 0 AND item_id IS NOT NULL AND sold_at IS NOT NULL
), basket_entries AS (
    SELECT DISTINCT transaction_id, item_id
    FROM pos_lines WHERE quantity > 0 AND item_id IS NOT NULL
), items AS (
    FROM item_records QUALIFY row_version = max(row_version) OVER (PARTITION BY item_id)
), outlets AS (
    FROM outlet_records QUALIFY row_version = max(row_version) OVER (PARTITION BY outlet_id)
), manufacturers AS (
    SELECT manufacturer_id, nullif(trim(manufacturer_name, ' '), '') AS manufacturer
    FROM manufacturer_records
    QUALIFY row_version = max(row_version) OVER (PARTITION BY manufacturer_id)
), tenants AS (
    SELECT retail_id, min(schema_name) AS schema_name, count(DISTINCT schema_name) AS n_schemas
    FROM retailers WHERE schema_name <> '' GROUP BY retail_id
), first_tenant AS (
    SELECT min(retail_id) AS retail_id FROM tenants
), last_changes AS (
    SELECT DISTINCT * FROM transaction_changes
    QUALIFY change_version = max(change_version) OVER (PARTITION BY transaction_id)
), corrected_headers AS (
    SELECT transaction_id, retail_id, outlet_id, customer_id, sold_at, status, total_amount,
           CAST(NULL AS BIGINT) AS last_version
    FROM headers ANTI JOIN last_changes USING (transaction_id)
    UNION ALL
    SELECT transaction_id, retail_id, outlet_id, customer_id, sold_at, status, total_amount,
           change_version
    FROM last_changes WHERE op <> 'D'
), message_texts AS (
    -- The pattern cuts bytes into UTF-8 sequences; incomplete and invalid ones become U+FFFD.
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(hex(msg_value), '(C[2-F]|D.)[8-B].'
            || '|(E0[AB].|E[1-CEF][8-B].|ED[89].)([8-B].)?'
            || '|(F0[9AB].|F[123][8-B].|F48.)([8-B].){0,2}|..'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS json
    FROM topic_messages
), feed_documents AS (
    SELECT *, try_cast(json AS JSON) AS document FROM message_texts
    UNION ALL BY NAME
    SELECT response_id, fetched_at, generate_subscripts(elements, 1) - 1 AS position,
           unnest(elements) AS document
    FROM (SELECT *, try_cast(body AS JSON) -> '$.results[*]' AS elements FROM api_responses)
), feed_records AS (
    SELECT *, document ->> '$.city' AS city, document ->> '$.country' AS country,
           CASE WHEN json_type(document, '$.locations') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.locations' AS INTEGER) END AS locations,
           CASE WHEN json_type(document, '$.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.count' AS INTEGER) END AS count
    FROM feed_documents
), fetched_records AS (
    FROM feed_records WHERE response_id IS NOT NULL
), delivered_records AS (
    FROM feed_records WHERE topic = 'test'
)
