SELECT * FROM customer_order_stats
