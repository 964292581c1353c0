with cutoffs as (${monthly_cutoffs}), ${events_at_cutoffs}
select cutoff as prediction_cutoff_date, order_item_id,
    cast(units as int) as returned_quantity, cast(refunds as decimal(14, 2)) as refund_amount,
    day as latest_return_date, updated as latest_return_updated_date
from known_returns
