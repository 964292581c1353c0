from (values
    ('customers', 'country_code', ['DE', 'AT', 'CH', 'NL', 'FR']),
    ('customers', 'acquisition_channel', ['organic', 'paid_search', 'referral', 'affiliate']),
    ('products', 'category', ['electronics', 'home', 'sports', 'books', 'beauty']),
    ('orders', 'order_status', ['pending', 'paid', 'completed', 'cancelled']),
    ('orders', 'sales_channel', ['web', 'mobile', 'marketplace']),
    ('orders', 'currency', ['EUR']),
    ('payments', 'payment_method', ['card', 'paypal', 'bank_transfer']),
    ('payments', 'payment_status', ['pending', 'succeeded', 'failed']),
    ('returns', 'return_reason', ['damaged', 'unwanted', 'wrong_item', 'defective', 'late_delivery'])
) lists (source, column_name, codes)
