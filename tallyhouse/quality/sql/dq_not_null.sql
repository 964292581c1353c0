with gaps as (
    select 'delta_customers' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_customers
    union all by name select 'delta_products' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_products
    union all by name select 'delta_orders' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_orders
    union all by name select 'delta_order_items' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_order_items
    union all by name select 'delta_payments' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_payments
    union all by name select 'delta_returns' as table_name, load_seq, batch_no, #1 as row_id,
        columns(* exclude (load_seq, batch_no)) is null from delta_returns
)
select distinct table_name, load_seq, column_name, batch_no, row_id
from (unpivot gaps on columns(* exclude (table_name, load_seq, batch_no, row_id)) into name column_name value is_missing)
where is_missing
