select distinct on (order_id) * exclude (batch_no, load_seq)
from (
    from raw_orders
    union all by name
    from delta_orders
    where load_seq not in (select load_seq from (${faulty_deliveries}) where table_name = 'delta_orders')
)
order by load_seq desc nulls last
