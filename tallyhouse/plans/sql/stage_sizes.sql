-- The row counts of a run from the export to the trained model.
select 'load' as stage, table_name as item, rows_loaded as row_count from (${baseline_load})
union all
from (
    with ${sources_after_baseline}
    select 'build', model, row_count from (${warehouse_full_refresh})
    union all select 'train', split, count(*) from (${split_dataset}) group by split
)
