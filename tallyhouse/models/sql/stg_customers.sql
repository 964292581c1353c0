select * exclude (_loaded_at) replace (
        lower(trim(email, ' ')) as email,
        upper(trim(country_code, ' ')) as country_code,
        lower(trim(acquisition_channel, ' ')) as acquisition_channel),
    _loaded_at as source_loaded_at
from raw_customers
