-- uses: churn_labels, country_indicators, customer_rfm
WITH labelled AS (
    SELECT window_name, customer_id, last_country, cohort_month, churn
    FROM churn_labels
    JOIN country_indicators USING (window_name, customer_id)
    JOIN customer_rfm USING (window_name, customer_id)
), train AS (
    FROM labelled WHERE window_name = 'train'
)
SELECT
    window_name, customer_id, last_country, cohort_month,
    coalesce(
        (SELECT avg(churn) FROM train WHERE last_country = later.last_country),
        (SELECT avg(churn) FROM train)
    ) AS te_last_country,
    coalesce(
        (SELECT avg(churn) FROM train WHERE cohort_month = later.cohort_month),
        (SELECT avg(churn) FROM train)
    ) AS te_cohort_month
FROM labelled later
WHERE window_name <> 'train'
