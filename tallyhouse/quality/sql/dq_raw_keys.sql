with sent as (${deliveries}),
ids as (select table_name, id from (${source_rows}) union select table_name, id from sent)
select 'delta_' || table_name as table_name, load_seq, table_name[:-2] || '_id' as column_name,
    'missing_id' as violation, id as row_id
from sent where id is null
union all
select 'delta_' || d.table_name, d.load_seq, d.parent.name[:-2] || '_id', 'missing_parent', d.id
from (select *, unnest(parents) as parent from sent) d
anti join ids on ids.table_name = d.parent.name and ids.id = d.parent.id
where d.parent.id is not null
union all
select distinct 'delta_customers', load_seq, 'email', 'taken', customer_id from delta_customers d
where exists (from raw_customers o where o.email = d.email and o.customer_id != d.customer_id)
    or exists (
        from (from delta_customers where columns(*) is not null) o
        where o.email = d.email and o.customer_id != d.customer_id and o.load_seq < d.load_seq)
union all
select distinct 'delta_products', load_seq, 'sku', 'taken', product_id from delta_products d
where exists (from raw_products o where o.sku = d.sku and o.product_id != d.product_id)
    or exists (
        from (from delta_products where columns(*) is not null) o
        where o.sku = d.sku and o.product_id != d.product_id and o.load_seq < d.load_seq)
