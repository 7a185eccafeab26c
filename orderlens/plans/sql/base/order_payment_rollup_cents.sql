SELECT order_id,
       coalesce(sum(amount), 0) AS total_c, count(*) AS payment_count,
       coalesce(sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END), 0) AS card_c,
       coalesce(sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END), 0) AS bank_c,
       coalesce(sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END), 0) AS coupon_c,
       CASE WHEN count(payment_method) = 0 THEN NULL
            ELSE array_to_string(list_sort(list_distinct(list(payment_method) FILTER (WHERE payment_method IS NOT NULL))), ', ') END AS payment_methods_used,
       CAST(max(CASE WHEN payment_method = 'coupon' THEN 1 ELSE 0 END) AS INTEGER) AS used_coupon,
       CAST(max(CASE WHEN payment_method = 'credit_card' THEN 1 ELSE 0 END) AS INTEGER) AS used_credit_card
FROM raw_payments WHERE order_id IS NOT NULL GROUP BY order_id
