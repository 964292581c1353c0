select t.table_name, count(r.id) as rows_read, count(r.id) - count(l.id) as rows_rejected, count(l.id) as rows_loaded
from (${source_tables}) t
left join (${source_rows}) r on r.table_name = t.table_name
left join (with ${sources_after_baseline} from (${source_rows})) l on l.table_name = r.table_name and l.id = r.id
group by 1
