with stored as (${fct_orders}),
fresh as (with ${sources_after_load} from (${fct_orders})),
order_facts as (${merged_facts})
${days_of_order_facts}
