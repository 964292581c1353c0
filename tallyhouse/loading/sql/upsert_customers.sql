with ${sources_after_load}
select * from raw_customers
