-- Common table expressions for the sources after every valid delivery.
faulty as (${faulty_deliveries} union select table_name, load_seq from (${dq_raw_keys}) where violation = 'taken'),
taken_customers as (
    from delta_customers where load_seq not in (select load_seq from faulty where table_name = 'delta_customers')
),
taken_products as (
    from delta_products where load_seq not in (select load_seq from faulty where table_name = 'delta_products')
),
taken_orders as (
    from delta_orders where load_seq not in (select load_seq from faulty where table_name = 'delta_orders')
        and customer_id in (select customer_id from main.raw_customers union select customer_id from taken_customers)
),
taken_order_items as (
    from delta_order_items where load_seq not in (select load_seq from faulty where table_name = 'delta_order_items')
        and order_id in (select order_id from main.raw_orders union select order_id from taken_orders)
        and product_id in (select product_id from main.raw_products union select product_id from taken_products)
),
taken_payments as (
    from delta_payments where load_seq not in (select load_seq from faulty where table_name = 'delta_payments')
        and order_id in (select order_id from main.raw_orders union select order_id from taken_orders)
),
taken_returns as (
    from delta_returns where load_seq not in (select load_seq from faulty where table_name = 'delta_returns')
        and order_item_id in (
            select order_item_id from main.raw_order_items union select order_item_id from taken_order_items)
),
${sources_after_deliveries}
