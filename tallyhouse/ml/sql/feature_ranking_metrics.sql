with scores as (select {split: split, feature: feature} as part, amount as score, label from (${feature_values}))
select part.split, part.feature, roc_auc, pr_auc from (${ranking_of_scores})
