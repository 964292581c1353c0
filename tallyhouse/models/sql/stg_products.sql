-- DuckDB maps case letter by letter, so the one common letter that expands is spelled out first.
select * exclude (_loaded_at) replace (
        upper(replace(trim(sku, ' '), 'ß', 'ss')) as sku,
        trim(product_name, ' ') as product_name,
        lower(trim(category, ' ')) as category),
    _loaded_at as source_loaded_at
from raw_products
