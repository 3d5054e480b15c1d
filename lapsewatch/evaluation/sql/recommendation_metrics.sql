-- uses: placed_candidates, label_period_purchases
WITH lengths AS (
    SELECT unnest([5, 10, 20]) AS k
), wanted AS (
    SELECT customer_id, count(*) AS relevant
    FROM label_period_purchases
    WHERE window_name = 'test'
    GROUP BY ALL
), found AS (
    SELECT
        k, customer_id, relevant,
        count(DISTINCT stock_code) FILTER (relevance = 1 AND place <= k) AS hits,
        sum(if(place <= k, relevance / log2(place + 1), 0)) AS gain
    FROM lengths, placed_candidates JOIN wanted USING (customer_id)
    GROUP BY ALL
)
SELECT
    k,
    count(customer_id) AS customers,
    coalesce(avg(hits / relevant), 0) AS recall,
    coalesce(
        avg(gain / list_sum(list_transform(range(least(k, relevant)), lambda i: 1 / log2(i + 2)))),
        0
    ) AS ndcg
FROM lengths LEFT JOIN found USING (k)
GROUP BY ALL
