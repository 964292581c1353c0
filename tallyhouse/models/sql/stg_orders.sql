select * exclude (_loaded_at) replace (
        lower(trim(order_status, ' ')) as order_status,
        lower(trim(sales_channel, ' ')) as sales_channel,
        upper(trim(currency, ' ')) as currency),
    _loaded_at as source_loaded_at
from raw_orders
