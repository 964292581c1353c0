select order_date, sales_channel,
    cast(coalesce(b.order_count, 0) as bigint) as orders_before, cast(coalesce(a.order_count, 0) as bigint) as orders_after,
    coalesce(b.post_refund_revenue, 0) as revenue_before, coalesce(a.post_refund_revenue, 0) as revenue_after,
    coalesce(b.margin, 0) as margin_before, coalesce(a.margin, 0) as margin_after
from (${mart_daily_sales}) b
full join (with ${sources_after_feeds} from (${mart_daily_sales})) a using (order_date, sales_channel)
where orders_before != orders_after or revenue_before != revenue_after or margin_before != margin_after
