-- uses: expanded_features
SELECT
    feature,
    count(value) AS n_values,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    median(value) AS median_value,
    max(value) AS max_value
FROM (
    SELECT COLUMNS(* EXCLUDE (window_name, customer_id, last_country, country_flags))::DOUBLE
    FROM (SELECT 'train' AS window_name) LEFT JOIN expanded_features USING (window_name)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY ALL
