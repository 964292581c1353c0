select * exclude (_loaded_at) replace (
        lower(trim(payment_method, ' ')) as payment_method,
        lower(trim(payment_status, ' ')) as payment_status),
    _loaded_at as source_loaded_at
from raw_payments
