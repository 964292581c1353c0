select table_name, load_seq from (${dq_not_null}) union select table_name, load_seq from (${dq_raw_checks})
