-- One row per training row and feature.
select split, repeat_purchase_30d as label, feature, amount
from (unpivot (select split, repeat_purchase_30d, columns('days|last_30d|_90d|lifetime')::double from (${split_dataset}))
    on columns(* exclude (split, repeat_purchase_30d)) into name feature value amount)
