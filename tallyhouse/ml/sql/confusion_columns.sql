-- Aggregates over rows with a `probability` and a label.
count(*) filter (probability < 0.5 and repeat_purchase_30d = 0) as tn,
count(*) filter (probability >= 0.5 and repeat_purchase_30d = 0) as fp,
count(*) filter (probability < 0.5 and repeat_purchase_30d = 1) as fn,
count(*) filter (probability >= 0.5 and repeat_purchase_30d = 1) as tp,
tp / greatest(tp + fp, 1) as "precision",
tp / greatest(tp + fn, 1) as recall,
2 * tp / greatest(2 * tp + fp + fn, 1) as f1
