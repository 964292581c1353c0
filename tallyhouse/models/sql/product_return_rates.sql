with sold as (
    select * from raw_order_items
    where order_id in (select order_id from (${stg_orders}) where order_status in ('paid', 'completed'))
),
reasons as (
    select s.product_id, r.return_reason, sum(r.return_quantity) as units, sum(r.refund_amount) as refunds
    from sold s join (${stg_returns}) r on r.order_item_id = s.order_item_id
    group by all
)
select p.product_id,
    cast(coalesce(max(s.units), 0) as bigint) as units_sold,
    cast(coalesce(sum(r.units), 0) as bigint) as returned_quantity,
    cast(coalesce(sum(r.refunds), 0) as decimal(20, 2)) as refunds,
    cast(coalesce(round(10000 * returned_quantity / nullif(units_sold, 0)), 0)::bigint * 0.0001
        as decimal(10, 4)) as unit_return_rate,
    first(r.return_reason order by r.units desc, r.return_reason) as top_return_reason
from raw_products p
left join (select product_id, sum(quantity) as units from sold group by all) s on s.product_id = p.product_id
left join reasons r on r.product_id = p.product_id
group by 1
