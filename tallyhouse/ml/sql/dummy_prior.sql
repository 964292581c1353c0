select split, max(probability) as probability,
    if(count(distinct repeat_purchase_30d) = 2, 0.5::double, null) as roc_auc,
    if(count(distinct repeat_purchase_30d) = 2, avg(repeat_purchase_30d), null) as pr_auc,
    ${confusion_columns}
from (select *, avg(repeat_purchase_30d) filter (split = 'train') over () as probability from (${split_dataset}))
where split != 'train'
group by 1
