select feature,
    list_position([
        'customer_tenure_days', 'days_since_last_order', 'orders_last_30d', 'orders_last_90d',
        'orders_lifetime_before_cutoff', 'units_last_30d', 'units_last_90d', 'revenue_last_30d', 'revenue_last_90d',
        'lifetime_revenue_before_cutoff', 'avg_order_value_90d', 'avg_order_value_lifetime', 'discount_usage_rate_90d',
        'lifetime_discount_usage_rate', 'returned_quantity_90d', 'return_rate_90d', 'successful_payment_rate_90d'
    ], feature) as feature_index,
    median(amount) as train_median, avg(amount) as train_mean,
    if(min(amount) = max(amount), 1, stddev_pop(amount)) as train_scale
from (${feature_values})
where split = 'train'
group by 1
