select r.order_item_id,
    cast(sum(r.return_quantity) as int) as returned_quantity,
    cast(sum(r.refund_amount) as decimal(14, 2)) as refund_amount,
    cast(count(r.return_id) as int) as return_event_count,
    greatest(max(r.updated_at), max(r._loaded_at)) as return_updated_at
from raw_returns r
group by all
