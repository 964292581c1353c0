-- ROC AUC by the rank-sum formula, and average precision, per `part` of a relation `scores (part, score, label)`.
select part, count(*) as row_count, count(*) filter (label = 1) as positive_rows,
    if(min(label) < max(label),
        (sum(label * (below + (tied + 1) / 2)) - positive_rows * (positive_rows + 1) / 2)
            / positive_rows / (row_count - positive_rows), null) as roc_auc,
    if(min(label) < max(label), avg(hit_rate) filter (label = 1), null) as pr_auc
from (
    select part, label,
        rank() over (partition by part order by score) - 1 as below,
        count(*) over (partition by part, score) as tied,
        avg(label) over (partition by part order by score desc) as hit_rate
    from scores
)
group by part
