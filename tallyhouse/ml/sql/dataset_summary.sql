select parts.split, count(customer_id) as row_count, count(distinct customer_id) as customers,
    cast(count(distinct prediction_cutoff_date) as int) as cutoff_count,
    coalesce(array_to_string(list_sort(list(distinct prediction_cutoff_date)), ','), '') as cutoffs,
    count(*) filter (repeat_purchase_30d = 1) as positive_rows,
    count(*) filter (repeat_purchase_30d = 0) as negative_rows,
    coalesce(avg(repeat_purchase_30d), 0) as positive_rate
from (select unnest(['all', 'train', 'validation', 'test']) as split) parts
left join (${split_dataset}) d on parts.split in ('all', d.split)
group by 1
