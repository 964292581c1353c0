select unnest(['customers', 'products', 'orders', 'order_items', 'payments', 'returns']) as table_name
