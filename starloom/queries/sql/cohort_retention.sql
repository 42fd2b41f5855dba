WITH active AS (
    SELECT DISTINCT cust_id, date_trunc('month', order_date)::DATE AS active_month
    FROM star_lines WHERE order_date IS NOT NULL
),
cohorts AS (
    SELECT cust_id, min(active_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active GROUP BY cust_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cust_id) GROUP BY cohort_month, months_since, cohort_size
