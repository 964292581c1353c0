with versions as (
    select 'before' as state, * from (${ml_customer_training_dataset})
    union all
    select 'after', * from (with ${sources_after_feeds} select * from (${ml_customer_training_dataset}))
),
customers as (
    select prediction_cutoff_date, bool_or(state = 'before') as was_there, bool_or(state = 'after') as is_there,
        count(distinct features) as feature_versions, count(distinct repeat_purchase_30d) as label_versions
    from (select *, concat_ws('|', *columns('days|last_30d|_90d|lifetime')) as features from versions)
    group by customer_id, prediction_cutoff_date
)
select prediction_cutoff_date,
    count(*) filter (was_there) as rows_before, count(*) filter (is_there) as rows_after,
    count(*) filter (not was_there) as rows_added, count(*) filter (not is_there) as rows_removed,
    count(*) filter (feature_versions > 1) as features_changed, count(*) filter (label_versions > 1) as labels_changed
from customers
group by 1
