-- Common table expressions that hide each raw table behind its state after the relation `taken_<table>`.
raw_customers as (
    select distinct on (customer_id) * exclude (batch_no, load_seq)
    from (from main.raw_customers union all by name from taken_customers) order by load_seq desc nulls last
),
raw_products as (
    select distinct on (product_id) * exclude (batch_no, load_seq)
    from (from main.raw_products union all by name from taken_products) order by load_seq desc nulls last
),
raw_orders as (
    select distinct on (order_id) * exclude (batch_no, load_seq)
    from (from main.raw_orders union all by name from taken_orders) order by load_seq desc nulls last
),
raw_order_items as (
    select distinct on (order_item_id) * exclude (batch_no, load_seq)
    from (from main.raw_order_items union all by name from taken_order_items) order by load_seq desc nulls last
),
raw_payments as (
    select distinct on (payment_id) * exclude (batch_no, load_seq)
    from (from main.raw_payments union all by name from taken_payments) order by load_seq desc nulls last
),
raw_returns as (
    select distinct on (return_id) * exclude (batch_no, load_seq)
    from (from main.raw_returns union all by name from taken_returns) order by load_seq desc nulls last
)
