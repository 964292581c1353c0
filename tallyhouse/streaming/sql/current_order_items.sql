select distinct on (order_item_id) * exclude (batch_no, load_seq)
from (
    from raw_order_items
    union all by name
    from delta_order_items
    where columns(*) is not null and quantity > 0 and unit_price >= 0
        and discount_amount between 0 and quantity * unit_price
)
order by load_seq desc nulls last
