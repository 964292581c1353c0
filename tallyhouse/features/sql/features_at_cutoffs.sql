-- The features at each row of `cutoffs`, which the including statement defines.
with ${events_at_cutoffs},
totals as (
    select customer_id, cutoff, count(*) as n, count(*) filter (age < 30) as n30, count(*) filter (age < 90) as n90,
        sum(if(age < 30, units, 0)) as units30, sum(if(age < 90, units, 0)) as units90,
        sum(revenue) as spent, sum(if(age < 30, revenue, 0)) as spent30, sum(if(age < 90, revenue, 0)) as spent90,
        count(*) filter (discounts > 0) as deals, count(*) filter (discounts > 0 and age < 90) as deals90,
        sum(if(age < 90, returned, 0)) as returned90,
        max(columns(['day', 'updated', 'return_day', 'return_updated']))
    from known_orders
    group by 1, 2
)
select concat(t.customer_id, '-', t.cutoff) as customer_cutoff_key, t.customer_id,
    t.cutoff as prediction_cutoff_date, k.last_day as dataset_observation_end_date,
    cast(t.cutoff - cast(timezone('UTC', c.created_at) as date) as int) as customer_tenure_days,
    cast(t.cutoff - t.day as int) as days_since_last_order,
    cast(n30 as int) as orders_last_30d, cast(n90 as int) as orders_last_90d,
    cast(n as int) as orders_lifetime_before_cutoff,
    cast(units30 as int) as units_last_30d, cast(units90 as int) as units_last_90d,
    cast(spent30 as decimal(16, 2)) as revenue_last_30d, cast(spent90 as decimal(16, 2)) as revenue_last_90d,
    cast(spent as decimal(16, 2)) as lifetime_revenue_before_cutoff,
    cast(round((spent90 * 100)::bigint / greatest(n90, 1))::bigint * 0.01 as decimal(16, 2)) as avg_order_value_90d,
    cast(round((spent * 100)::bigint / n)::bigint * 0.01 as decimal(16, 2)) as avg_order_value_lifetime,
    cast(round(10000 * deals90 / greatest(n90, 1))::bigint * 0.0001 as decimal(10, 4)) as discount_usage_rate_90d,
    cast(round(10000 * deals / n)::bigint * 0.0001 as decimal(10, 4)) as lifetime_discount_usage_rate,
    cast(returned90 as int) as returned_quantity_90d,
    cast(coalesce(round(10000 * returned90 / nullif(units90, 0)), 0)::bigint * 0.0001
        as decimal(10, 4)) as return_rate_90d,
    cast(coalesce(a.rate, 0) as decimal(10, 4)) as successful_payment_rate_90d,
    t.day as latest_feature_order_date, t.updated as latest_feature_order_updated_date,
    t.return_day as latest_feature_return_date, t.return_updated as latest_feature_return_updated_date,
    a.day as latest_feature_payment_attempt_date, a.updated as latest_feature_payment_updated_date
from totals t
join cutoffs k on k.cutoff = t.cutoff
join raw_customers c on c.customer_id = t.customer_id
left join recent_attempts a on a.customer_id = t.customer_id and a.cutoff = t.cutoff
