with cutoffs as (${monthly_cutoffs}), ${events_at_cutoffs}
select cutoff as prediction_cutoff_date, customer_id,
    cast(attempts as int) as attempt_count, cast(succeeded as int) as succeeded_count,
    rate as successful_payment_rate_90d, day as latest_payment_attempt_date, updated as latest_payment_updated_date
from recent_attempts
