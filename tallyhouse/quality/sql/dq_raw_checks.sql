with feeds as (
    select 'delta_customers' as table_name, #1 as row_id, * from delta_customers
    union by name select 'delta_products' as table_name, #1 as row_id, * from delta_products
    union by name select 'delta_orders' as table_name, #1 as row_id, * from delta_orders
    union by name select 'delta_order_items' as table_name, #1 as row_id, * from delta_order_items
    union by name select 'delta_payments' as table_name, #1 as row_id, * from delta_payments
    union by name select 'delta_returns' as table_name, #1 as row_id, * from delta_returns
)
select table_name, load_seq, 'code_list' as check_name, column_name, row_id
from (unpivot feeds on columns('code|channel|category|status|currency|method|reason') into name column_name value sent)
join (${code_lists}) using (column_name)
where not list_contains(codes, sent)
union all select table_name, load_seq, 'positive', column_name, row_id
from (unpivot feeds on quantity, return_quantity into name column_name value sent) where sent <= 0
union all select table_name, load_seq, 'non_negative', column_name, row_id
from (unpivot feeds on columns('price|cost|amount') into name column_name value sent) where sent < 0
union all select table_name, load_seq, 'upper_limit', 'unit_cost', row_id from feeds where unit_cost > list_price
union all select table_name, load_seq, 'upper_limit', 'discount_amount', row_id
from feeds where discount_amount > quantity * unit_price
