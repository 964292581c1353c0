-- `stored` after an incremental update from `fresh`; the including statement defines both.
from (${recent_facts})
union all
from stored anti join (${recent_facts}) using (order_id)
