select o.order_id,
    max(greatest(o.updated_at, o._loaded_at)) as header_changed_at,
    max(greatest(i.updated_at, i._loaded_at)) as lines_changed_at,
    max(greatest(p.updated_at, p._loaded_at)) as products_changed_at,
    max(greatest(r.updated_at, r._loaded_at)) as returns_changed_at,
    max(y.payment_updated_at) as payments_changed_at,
    greatest(header_changed_at, lines_changed_at, products_changed_at, returns_changed_at, payments_changed_at)
        as source_updated_at
from raw_orders o
join raw_order_items i on i.order_id = o.order_id
join raw_products p on p.product_id = i.product_id
left join raw_returns r on r.order_item_id = i.order_item_id
left join (${int_payments_by_order}) y on y.order_id = o.order_id
group by 1
