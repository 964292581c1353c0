select prediction_cutoff_date, count(*) as rows_checked,
    count(*) filter (newest > prediction_cutoff_date) as rows_failing,
    max(columns('latest_feature'))
from (select *, greatest(*columns('latest_feature')) as newest from (${ml_customer_features}))
group by 1
