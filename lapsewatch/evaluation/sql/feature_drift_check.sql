-- uses: baseline_features, country_indicators
WITH cells AS (
    SELECT window_name, feature, round(value, 9) AS number, NULL AS text
    FROM (
        SELECT window_name, COLUMNS(* EXCLUDE (window_name, customer_id, country_flags))::DOUBLE
        FROM (SELECT 'train' AS window_name) FULL JOIN baseline_features USING (window_name)
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (window_name))))
    UNION ALL
    SELECT window_name, 'last_country', NULL, last_country
    FROM (SELECT 'train' AS window_name) FULL JOIN country_indicators USING (window_name)
), sizes AS (
    SELECT
        feature,
        count(coalesce(text, number::VARCHAR)) FILTER (window_name = 'train') AS n_reference,
        count(coalesce(text, number::VARCHAR)) FILTER (window_name = 'test') AS n_current,
        stddev_pop(number) FILTER (window_name = 'train') AS spread
    FROM cells
    GROUP BY ALL
), shares AS (
    SELECT
        feature, number, text,
        count(*) FILTER (window_name = 'train') / nullif(max(n_reference), 0) AS p,
        count(*) FILTER (window_name = 'test') / nullif(max(n_current), 0) AS q
    FROM cells JOIN sizes USING (feature)
    WHERE window_name <> 'val' AND (number IS NOT NULL OR text IS NOT NULL)
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        abs(sum(p - q) OVER along) AS gap,
        lead(number) OVER along - number AS width,
        if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q))) AS divergence
    FROM shares
    WINDOW along AS (PARTITION BY feature ORDER BY number, text)
), measured AS (
    SELECT
        feature, n_reference, n_current,
        if(count(number) > 5, 'wasserstein', 'jensen_shannon') AS method,
        if(
            count(number) > 5,
            sum(gap * width) / greatest(max(spread), 0.001),
            sqrt(abs(sum(divergence)) / 2)
        ) AS distance,
        max(gap) FILTER (number IS NOT NULL) AS ks_statistic
    FROM sizes LEFT JOIN steps USING (feature)
    GROUP BY ALL
)
SELECT
    *,
    coalesce(distance >= 0.1, false) AS drifted,
    avg(drifted::INT) OVER () >= 0.5 AS dataset_drift
FROM measured
