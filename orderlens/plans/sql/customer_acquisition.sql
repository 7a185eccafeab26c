SELECT CAST(year(first_order_date) AS INTEGER) AS acquisition_year,
       CAST(month(first_order_date) AS INTEGER) AS acquisition_month, count(*) AS new_customers
FROM customer_dimension_cents WHERE first_order_date IS NOT NULL GROUP BY 1, 2
