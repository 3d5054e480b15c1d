-- uses: history_lines
SELECT
    window_name, customer_id,
    avg((isodow(invoice_date) = 1)::INT) AS dow_0_share,
    avg((isodow(invoice_date) = 2)::INT) AS dow_1_share,
    avg((isodow(invoice_date) = 3)::INT) AS dow_2_share,
    avg((isodow(invoice_date) = 4)::INT) AS dow_3_share,
    avg((isodow(invoice_date) = 5)::INT) AS dow_4_share,
    avg((isodow(invoice_date) = 6)::INT) AS dow_5_share,
    avg((isodow(invoice_date) = 7)::INT) AS dow_6_share,
    avg((hour(invoice_date) BETWEEN 6 AND 11)::INT) AS share_morning,
    avg((hour(invoice_date) BETWEEN 12 AND 17)::INT) AS share_afternoon,
    avg((hour(invoice_date) >= 18)::INT) AS share_evening,
    avg((isodow(invoice_date) >= 6)::INT) AS weekend_share
FROM history_lines
GROUP BY ALL
