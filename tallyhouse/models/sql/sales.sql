-- The order facts that count as revenue, with their day.
select *, cast(timezone('UTC', ordered_at) as date) as order_date
from (${fct_orders})
where order_status in ('paid', 'completed')
