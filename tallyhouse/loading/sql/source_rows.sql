-- The id and times of every row of the six raw tables.
select 'customers' as table_name, customer_id as id, updated_at, _loaded_at from raw_customers
union all select 'products', product_id, updated_at, _loaded_at from raw_products
union all select 'orders', order_id, updated_at, _loaded_at from raw_orders
union all select 'order_items', order_item_id, updated_at, _loaded_at from raw_order_items
union all select 'payments', payment_id, updated_at, _loaded_at from raw_payments
union all select 'returns', return_id, updated_at, _loaded_at from raw_returns
