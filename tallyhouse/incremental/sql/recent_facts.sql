-- The rows of `fresh` inside the lookback of `stored`; the including statement defines both.
select * from fresh
where coalesce(epoch_us(source_updated_at) >= (select epoch_us(max(source_updated_at)) from stored) - 259200e6::bigint, true)
