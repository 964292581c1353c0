-- Every delivery once, with its id and the parents that it names.
select 'customers' as table_name, batch_no, load_seq, customer_id as id,
    []::struct(name varchar, id bigint)[] as parents
from delta_customers
union select 'products', batch_no, load_seq, product_id, [] from delta_products
union select 'orders', batch_no, load_seq, order_id, [{name: 'customers', id: customer_id}] from delta_orders
union select 'order_items', batch_no, load_seq, order_item_id,
    [{name: 'orders', id: order_id}, {name: 'products', id: product_id}] from delta_order_items
union select 'payments', batch_no, load_seq, payment_id, [{name: 'orders', id: order_id}] from delta_payments
union select 'returns', batch_no, load_seq, return_id, [{name: 'order_items', id: order_item_id}] from delta_returns
