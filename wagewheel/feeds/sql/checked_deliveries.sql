-- Every staged delivery payload with its fields and the reason why it is invalid, if it is.
-- uses staged_documents
WITH payloads AS (
    SELECT *,
        doc ->> 'rate' AS rate_text,
        doc ->> 'tip_sum' AS tip_text,
        [
            try_cast(regexp_extract(doc ->> name, '^-?\d+(\.\d+)?([eE][+-]?\d+)?$')
                AS DECIMAL(14, 2))
            FOR name IN ['tip_sum', 'sum']
        ] AS amounts,
        [
            try_cast(regexp_extract(doc ->> name, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$')
                AS TIMESTAMP)
            FOR name IN ['order_ts', 'delivery_ts']
        ] AS times
    FROM staged_documents
    WHERE feed = 'deliveries'
)
SELECT id, object_value, update_ts, doc, rate_text, tip_text,
    doc ->> 'order_id' AS order_key,
    doc ->> 'delivery_id' AS delivery_id,
    doc ->> 'courier_id' AS courier_key,
    CASE WHEN rate_text IN ('1', '2', '3', '4', '5') THEN rate_text::INT END AS rate,
    CASE WHEN json_exists(doc, 'tip_sum') THEN amounts[1] ELSE 0 END::DECIMAL(14, 2) AS tip_sum,
    times[1] AS order_ts,
    times[2] AS delivery_ts,
    amounts[2] AS feed_sum,
    CASE WHEN doc IS NULL THEN 'unreadable'
        WHEN order_key IS NULL OR delivery_id IS NULL OR courier_key IS NULL THEN 'missing_key'
        WHEN rate IS NULL THEN 'bad_rate'
        WHEN tip_sum IS NULL OR tip_sum < 0 THEN 'bad_tip' END AS reason
FROM payloads
