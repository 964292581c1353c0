select * exclude (_loaded_at) replace (lower(trim(return_reason, ' ')) as return_reason),
    _loaded_at as source_loaded_at
from raw_returns
