with cutoffs as (${monthly_cutoffs}), ${events_at_cutoffs}
select cutoff as prediction_cutoff_date, order_id, customer_id, day as order_date,
    cast(units as int) as units, cast(returned as int) as returned_quantity,
    cast(discounts as decimal(16, 2)) as discount_amount, cast(net_sales as decimal(16, 2)) as net_sales,
    cast(refunds as decimal(16, 2)) as refund_amount, cast(revenue as decimal(16, 2)) as post_refund_revenue
from known_orders
