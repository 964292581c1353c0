with core as (
    select 'dim_customers' as model, columns(['customer_id', 'email'])::varchar from (${dim_customers})
    union all by name
    select 'dim_products' as model, columns('_id|sku|price|cost')::varchar from (${dim_products})
    union all by name
    select 'fct_order_items' as model, columns('_id|quantity|_amount|net_sales|^cost')::varchar from (${fct_order_items})
    union all by name
    select 'fct_orders' as model, columns('_id|source_updated_at|_amount|net_sales|^cost')::varchar from (${fct_orders})
),
cells as (
    select model, column_name, cell, count(*) as n
    from core unpivot include nulls (cell for column_name in (columns(* exclude (model))))
    group by all
),
tests (model, column_names, test_names, parent) as (values
    ('dim_customers', ['customer_id'], ['unique', 'not_null'], null),
    ('dim_customers', ['email'], ['not_null'], null),
    ('dim_products', ['product_id', 'sku'], ['unique', 'not_null'], null),
    ('dim_products', ['list_price', 'unit_cost'], ['non_negative'], null),
    ('fct_order_items', ['order_item_id'], ['unique', 'not_null'], null),
    ('fct_order_items', ['order_id'], ['not_null', 'relationships'], 'fct_orders'),
    ('fct_order_items', ['product_id'], ['not_null', 'relationships'], 'dim_products'),
    ('fct_order_items', ['quantity', 'returned_quantity'], ['non_negative'], null),
    ('fct_order_items', ['gross_amount', 'discount_amount', 'net_sales', 'refund_amount', 'cost'], ['non_negative'], null),
    ('fct_orders', ['order_id'], ['unique', 'not_null'], null),
    ('fct_orders', ['customer_id'], ['not_null', 'relationships'], 'dim_customers'),
    ('fct_orders', ['source_updated_at'], ['not_null'], null),
    ('fct_orders', ['gross_amount', 'discount_amount', 'net_sales', 'refund_amount', 'cost'], ['non_negative'], null),
    ('fct_orders', ['successful_paid_amount'], ['non_negative'], null)
)
select t.model, t.column_name, t.test_name,
    cast(coalesce(sum(case t.test_name
        when 'unique' then if(c.cell is not null and c.n > 1, 1, 0)
        when 'not_null' then if(c.cell is null, c.n, 0)
        when 'non_negative' then if(c.cell like '-%', c.n, 0)
        else if(c.cell is not null and p.cell is null, c.n, 0)
    end), 0) as bigint) as failures,
    if(failures = 0, 'pass', 'fail') as status
from (select *, unnest(test_names) as test_name from (select *, unnest(column_names) as column_name from tests)) t
left join cells c on c.model = t.model and c.column_name = t.column_name
left join cells p on p.model = t.parent and p.column_name = t.column_name and p.cell = c.cell
group by 1, 2, 3
