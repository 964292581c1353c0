select model, case model[:2] when 'ml' then 'ml' when 'ma' then 'marts' else 'core' end as layer,
    row_count, distinct_keys, cast(revenue as decimal(20, 2)) as revenue
from (
    select 'dim_customers', count(*), count(distinct customer_id), null from (${dim_customers})
    union all select 'dim_products', count(*), count(distinct product_id), null from (${dim_products})
    union all select 'fct_order_items', count(*), count(distinct order_item_id), coalesce(sum(post_refund_revenue), 0)
    from (${fct_order_items})
    union all select 'fct_orders', count(*), count(distinct order_id), coalesce(sum(post_refund_revenue), 0)
    from (${fct_orders})
    union all select 'mart_daily_sales', count(*), count(distinct daily_sales_key), coalesce(sum(post_refund_revenue), 0)
    from (${mart_daily_sales})
    union all select 'mart_customer_360', count(*), count(distinct customer_id), coalesce(sum(post_refund_revenue), 0)
    from (${mart_customer_360})
    union all select 'ml_prediction_cutoffs', count(*), count(distinct prediction_cutoff_date), null
    from (${ml_prediction_cutoffs})
    union all select 'ml_customer_features', count(*), count(distinct (customer_id, prediction_cutoff_date)), null
    from (${ml_customer_features})
    union all select 'ml_customer_training_dataset', count(*), count(distinct (customer_id, prediction_cutoff_date)), null
    from (${ml_customer_training_dataset})
) sizes (model, row_count, distinct_keys, revenue)
