-- Common table expressions that hide each raw table behind its valid rows.
raw_customers as (
    from main.raw_customers
    where country_code in ('DE', 'AT', 'CH', 'NL', 'FR')
        and acquisition_channel in ('organic', 'paid_search', 'referral', 'affiliate')
        and customer_id in (select min(customer_id) from main.raw_customers group by email)
),
raw_products as (
    from main.raw_products
    where category in ('electronics', 'home', 'sports', 'books', 'beauty') and unit_cost between 0 and list_price
        and product_id in (select min(product_id) from main.raw_products group by sku)
),
raw_orders as (
    from main.raw_orders semi join raw_customers using (customer_id)
    where order_status in ('pending', 'paid', 'completed', 'cancelled')
        and sales_channel in ('web', 'mobile', 'marketplace') and currency = 'EUR'
),
raw_order_items as (
    from main.raw_order_items semi join raw_orders using (order_id) semi join raw_products using (product_id)
    where quantity > 0 and unit_price >= 0 and discount_amount between 0 and quantity * unit_price
),
raw_payments as (
    from main.raw_payments semi join raw_orders using (order_id)
    where payment_method in ('card', 'paypal', 'bank_transfer')
        and payment_status in ('pending', 'succeeded', 'failed') and amount >= 0
),
raw_returns as (
    from main.raw_returns semi join raw_order_items using (order_item_id)
    where return_quantity > 0 and refund_amount >= 0
        and return_reason in ('damaged', 'unwanted', 'wrong_item', 'defective', 'late_delivery')
)
