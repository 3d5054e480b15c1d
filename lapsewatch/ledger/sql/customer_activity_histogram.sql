-- uses: customer_activity_values
WITH logs AS (
    SELECT measure, ln(1 + value) AS x FROM customer_activity_values
), spans AS (
    SELECT
        measure,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM logs
    GROUP BY ALL
), bins AS (
    SELECT
        measure,
        i::INT AS bin_no,
        low + i * ((high - low) / 40) AS lower_edge,
        if(i = 39, high, low + (i + 1) * ((high - low) / 40)) AS upper_edge
    FROM spans, range(40) AS numbers(i)
)
SELECT bins.*, count(x) AS customers
FROM bins
LEFT JOIN logs ON logs.measure = bins.measure AND x >= lower_edge AND (x < upper_edge OR bin_no = 39)
GROUP BY ALL
