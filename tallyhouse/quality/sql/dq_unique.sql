select *, count(*) as occurrences
from (
    select 'raw_customers' as table_name, 'email' as column_name, email as repeated_value from (${stg_customers})
    union all select 'raw_products', 'sku', sku from (${stg_products})
    union all select 'delta_customers', 'customer_id', customer_id::varchar from delta_customers
    union all select 'delta_products', 'product_id', product_id::varchar from delta_products
    union all select 'delta_orders', 'order_id', order_id::varchar from delta_orders
    union all select 'delta_order_items', 'order_item_id', order_item_id::varchar from delta_order_items
    union all select 'delta_payments', 'payment_id', payment_id::varchar from delta_payments
    union all select 'delta_returns', 'return_id', return_id::varchar from delta_returns
)
group by 1, 2, 3
having count(repeated_value) > 1
