select * exclude (order_updated_at) from (${int_orders_enriched})
