select i.order_item_id, i.order_id, i.product_id, i.quantity,
    coalesce(r.returned_quantity, 0) as returned_quantity,
    coalesce(r.return_event_count, 0) as return_event_count,
    i.unit_price, p.unit_cost,
    cast(i.quantity * i.unit_price as decimal(14, 2)) as gross_amount,
    cast(i.discount_amount as decimal(14, 2)) as discount_amount,
    cast(gross_amount - i.discount_amount as decimal(14, 2)) as net_sales,
    cast(coalesce(r.refund_amount, 0) as decimal(14, 2)) as refund_amount,
    cast(net_sales - coalesce(r.refund_amount, 0) as decimal(14, 2)) as post_refund_revenue,
    cast(i.quantity * p.unit_cost as decimal(14, 2)) as cost,
    cast(post_refund_revenue - cost as decimal(14, 2)) as margin,
    greatest(i.updated_at, i._loaded_at, p.updated_at, p._loaded_at, r.return_updated_at) as source_updated_at
from raw_order_items i
join raw_products p on p.product_id = i.product_id
left join (${int_returns_by_order_item}) r on r.order_item_id = i.order_item_id
