with earlier as (${source_rows}),
received as (${deliveries}),
later as (with ${sources_after_load} from (${source_rows})),
taken as (
    with ${sources_after_load}
    select 'customers' as table_name, load_seq from taken_customers
    union select 'products', load_seq from taken_products
    union select 'orders', load_seq from taken_orders
    union select 'order_items', load_seq from taken_order_items
    union select 'payments', load_seq from taken_payments
    union select 'returns', load_seq from taken_returns
)
select t.table_name,
    count(d.load_seq) as rows_received,
    count(d.load_seq) - count(a.load_seq) as rows_rejected,
    count(distinct d.id) filter (a.load_seq is not null and e.id is null) as ids_inserted,
    count(distinct e.id) filter (a.load_seq is not null) as ids_updated,
    (select count(*) from later where table_name = t.table_name) as rows_after,
    (select max(_loaded_at) from later where table_name = t.table_name) as last_loaded_at
from (${source_tables}) t
left join received d on d.table_name = t.table_name
left join taken a on a.table_name = d.table_name and a.load_seq = d.load_seq
left join earlier e on e.table_name = d.table_name and e.id = d.id
group by 1
