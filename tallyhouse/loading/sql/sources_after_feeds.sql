-- Common table expressions for the sources after every complete delivery.
taken_customers as (from delta_customers where columns(*) is not null),
taken_products as (from delta_products where columns(*) is not null),
taken_orders as (from delta_orders where columns(*) is not null),
taken_order_items as (from delta_order_items where columns(*) is not null),
taken_payments as (from delta_payments where columns(*) is not null),
taken_returns as (from delta_returns where columns(*) is not null),
${sources_after_deliveries}
