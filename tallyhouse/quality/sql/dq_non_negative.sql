with measures as (
    select 'raw_products' as table_name, product_id as row_id, list_price, unit_cost from raw_products
    union all by name
    select 'raw_order_items' as table_name, order_item_id as row_id, quantity, unit_price, discount_amount
    from raw_order_items
    union all by name select 'raw_payments' as table_name, payment_id as row_id, amount from raw_payments
    union all by name
    select 'raw_returns' as table_name, return_id as row_id, return_quantity, refund_amount from raw_returns
)
select table_name, column_name, row_id, cast(measure as decimal(14, 2)) as bad_value
from (unpivot measures on columns(* exclude (table_name, row_id)) into name column_name value measure)
where measure < 0
