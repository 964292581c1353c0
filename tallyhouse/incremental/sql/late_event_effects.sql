select b.order_id, b.order_status as status_before, a.order_status as status_after,
    cast(a.net_sales - b.net_sales as decimal(16, 2)) as net_sales_change,
    cast(a.refund_amount - b.refund_amount as decimal(16, 2)) as refund_change,
    cast(a.successful_paid_amount - b.successful_paid_amount as decimal(16, 2)) as paid_change
from (${fct_orders}) b
join (${fct_orders_after_feeds}) a on a.order_id = b.order_id
where status_before != status_after or net_sales_change != 0 or refund_change != 0 or paid_change != 0
