-- Common table expressions that pair events with each row of `cutoffs`, which the including statement defines.
dated_orders as (
    select *, cast(timezone('UTC', ordered_at) as date) as day, cast(timezone('UTC', updated_at) as date) as updated
    from (${stg_orders})
),
dated_payments as (
    select *, cast(timezone('UTC', attempted_at) as date) as day, cast(timezone('UTC', updated_at) as date) as updated
    from (${stg_payments})
),
dated_returns as (
    select *, cast(timezone('UTC', returned_at) as date) as day, cast(timezone('UTC', updated_at) as date) as updated
    from raw_returns
),
known_payments as (select * from cutoffs join dated_payments on day <= cutoff and updated <= cutoff),
known_returns as (
    select cutoff, order_item_id, count(*) as events, sum(return_quantity) as units, sum(refund_amount) as refunds,
        max(day) as day, max(updated) as updated
    from cutoffs join dated_returns on day <= cutoff and updated <= cutoff
    group by 1, 2
),
known_orders as (
    select p.cutoff, o.order_id, o.customer_id, o.day, o.updated, p.cutoff - o.day as age,
        sum(i.quantity) as units, sum(i.discount_amount) as discounts, sum(i.net_sales) as net_sales,
        coalesce(sum(r.units), 0) as returned, coalesce(sum(r.refunds), 0) as refunds,
        sum(i.net_sales - coalesce(r.refunds, 0)) as revenue,
        sum(i.refund_amount - coalesce(r.refunds, 0)) as later_refunds,
        sum(i.return_event_count - coalesce(r.events, 0)) as later_returns,
        max(r.day) as return_day, max(r.updated) as return_updated
    from dated_orders o
    join (select distinct cutoff, order_id from known_payments where payment_status = 'succeeded') p
        on p.order_id = o.order_id and o.day <= p.cutoff and o.updated <= p.cutoff
    join (${fct_order_items}) i on i.order_id = o.order_id
    left join known_returns r on r.order_item_id = i.order_item_id and r.cutoff = p.cutoff
    where o.order_status in ('paid', 'completed')
    group by 1, 2, 3, 4, 5
),
recent_attempts as (
    select p.cutoff, o.customer_id, count(*) as attempts,
        count(*) filter (p.payment_status = 'succeeded') as succeeded,
        cast(round(10000 * succeeded / attempts)::bigint * 0.0001 as decimal(10, 4)) as rate,
        max(p.day) as day, max(p.updated) as updated
    from known_payments p
    join dated_orders o on o.order_id = p.order_id and p.cutoff - o.day between 0 and 89
    group by 1, 2
)
