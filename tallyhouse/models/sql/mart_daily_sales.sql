with order_facts as (${fct_orders})
${days_of_order_facts}
