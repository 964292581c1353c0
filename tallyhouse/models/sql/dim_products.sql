select * exclude (source_loaded_at) from (${stg_products})
