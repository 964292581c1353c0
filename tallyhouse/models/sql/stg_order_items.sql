select * exclude (_loaded_at), _loaded_at as source_loaded_at from raw_order_items
