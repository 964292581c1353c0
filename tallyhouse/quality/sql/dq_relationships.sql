select 'raw_orders' as table_name, 'customer_id' as column_name, order_id as row_id, customer_id as missing_id
from raw_orders anti join raw_customers using (customer_id)
union all select 'raw_order_items', 'order_id', order_item_id, order_id
from raw_order_items anti join raw_orders using (order_id)
union all select 'raw_order_items', 'product_id', order_item_id, product_id
from raw_order_items anti join raw_products using (product_id)
union all select 'raw_payments', 'order_id', payment_id, order_id
from raw_payments anti join raw_orders using (order_id)
union all select 'raw_returns', 'order_item_id', return_id, order_item_id
from raw_returns anti join raw_order_items using (order_item_id)
