-- uses: latest_replies, offered_products
SELECT
    customer_id, reply_id, readable,
    if(readable, list_filter(reply_codes, lambda x: x IN codes[:20]), codes[:20]) AS products
FROM offered_products JOIN latest_replies USING (customer_id)
