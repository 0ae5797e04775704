-- Three columns of the raw customers.
SELECT segment, customer_id, balance FROM raw_customer
