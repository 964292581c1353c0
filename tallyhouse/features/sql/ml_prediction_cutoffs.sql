with span as (
    select cast(timezone('UTC', min(ordered_at)) as date) as first_day,
        cast(timezone('UTC', max(ordered_at)) as date) as last_day
    from raw_orders
),
days as (select *, first_day + cast(unnest(range(90, last_day - first_day - 29)) as int) as day from span)
select day as prediction_cutoff_date, first_day as first_order_date,
    last_day as dataset_observation_end_date, day + 30 as observation_end_date
from days
where dayofmonth(day) = 1
