with links (table_name, column_name, gaps) as (
    select 'raw_orders', 'customer_id', count(*) - count(customer_id) from raw_orders
    union all select 'raw_order_items', 'order_id', count(*) - count(order_id) from raw_order_items
    union all select 'raw_order_items', 'product_id', count(*) - count(product_id) from raw_order_items
    union all select 'raw_payments', 'order_id', count(*) - count(order_id) from raw_payments
    union all select 'raw_returns', 'order_item_id', count(*) - count(order_item_id) from raw_returns
),
measures (table_name, column_name) as (
    select 'raw_order_items', unnest(['quantity', 'unit_price', 'discount_amount'])
    union all select 'raw_payments', 'amount'
    union all select 'raw_returns', unnest(['return_quantity', 'refund_amount'])
),
keys as (
    select 'raw_' || table_name as table_name, table_name[:-2] || '_id' as column_name,
        count(id) filter (n > 1) as repeats, coalesce(sum(n) filter (id is null), 0) as gaps
    from (${source_tables})
    left join (select table_name, id, count(*) as n from (${source_rows}) group by all) using (table_name)
    group by 1, 2
),
tests (table_name, column_name, test_name, failures) as (
    select table_name, column_name, 'unique', repeats from keys
    union all select table_name, column_name, 'not_null', gaps from keys
    union all select table_name, column_name, 'not_null', gaps from links
    union all select table_name, column_name, 'relationships', count(row_id)
    from links left join (${dq_relationships}) using (table_name, column_name) group by 1, 2
    union all select 'raw_' || source, column_name, 'accepted_values', count(bad_value)
    from (${code_lists}) left join (${dq_accepted_values}) using (column_name) group by 1, 2
    union all select table_name, column_name, 'non_negative', count(row_id)
    from measures left join (${dq_non_negative}) using (table_name, column_name) group by 1, 2
)
select * replace (cast(failures as bigint) as failures), if(failures = 0, 'pass', 'fail') as status from tests
