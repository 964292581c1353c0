with ${sources_after_feeds}
select * from (${fct_orders})
