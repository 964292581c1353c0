select table_name, max_loaded_at, cast(floor(age) as bigint) as age_seconds,
    case when age is null or age > 2 * warn_after then 'error' when age > warn_after then 'warn' else 'pass' end as status
from (
    select table_name, max(_loaded_at) as max_loaded_at,
        (epoch_us(timestamptz '2025-12-29 12:00:00+00') - epoch_us(max_loaded_at)) / 1000000 as age,
        if(table_name in ('customers', 'products'), 7 * 24, 12) * 3600 as warn_after
    from (${source_tables}) left join (${source_rows}) using (table_name)
    group by table_name
)
