with bought as (
    select customer_id, post_refund_revenue, cast(date_trunc('month', order_date) as date) as order_month,
        min(order_month) over (partition by customer_id) as cohort_month
    from (${sales})
),
months as (
    select cohort_month, count(distinct customer_id) as cohort_customers,
        cast(unnest(generate_series(cohort_month, (select max(order_month) from bought), interval 1 month)) as date)
            as order_month
    from bought
    group by cohort_month
),
figures as (
    select cohort_month, order_month, cohort_customers, count(distinct b.customer_id) as active_customers,
        count(b.customer_id) as order_count, coalesce(sum(b.post_refund_revenue), 0) as revenue
    from months left join bought b using (cohort_month, order_month)
    group by all
)
select cohort_month, order_month, cohort_customers, active_customers, order_count,
    cast(revenue as decimal(20, 2)) as post_refund_revenue,
    cast(sum(revenue) over (partition by cohort_month order by order_month) as decimal(20, 2)) as cumulative_revenue,
    cast(round(10000 * active_customers / cohort_customers)::bigint * 0.0001 as decimal(10, 4)) as retention_rate
from figures
