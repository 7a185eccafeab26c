SELECT id AS customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       array_to_string(list_transform(string_split(lower(first_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name_clean,
       array_to_string(list_transform(string_split(lower(last_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name_clean
FROM raw_customers
