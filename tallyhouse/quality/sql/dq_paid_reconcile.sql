select s.order_id, s.order_status, s.net_sales, s.successful_paid_amount
from (${sales}) s
where s.net_sales - s.successful_paid_amount not between -0.01 and 0.01
