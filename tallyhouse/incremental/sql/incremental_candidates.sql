with stored as (${fct_orders}), fresh as (${fct_orders_after_feeds})
select order_id, source_updated_at, if(order_id in (select order_id from stored), 'replace', 'insert') as action
from (${recent_facts})
