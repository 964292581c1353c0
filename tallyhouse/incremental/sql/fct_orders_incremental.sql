with stored as (${fct_orders}), fresh as (${fct_orders_after_feeds})
select * from (${merged_facts})
