with ${sources_after_feeds}
select * from (${int_payments_by_order})
