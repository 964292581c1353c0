with dataset as (
    select customer_id, prediction_cutoff_date, split, repeat_purchase_30d as label,
        columns('days|last_30d|_90d|lifetime')::double
    from (${split_dataset})
)
select customer_id, prediction_cutoff_date, split,
    (columns('days|0d|lifetime') - avg(columns('days|0d|lifetime')) filter (split = 'train') over ())
        / coalesce(nullif(stddev_pop(columns('days|0d|lifetime')) filter (split = 'train') over (), 0), 1),
    label as repeat_purchase_30d
from dataset
