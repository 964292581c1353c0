select i.order_item_id, i.quantity as purchased_quantity, cast(sum(r.return_quantity) as int) as returned_quantity
from raw_order_items i
join raw_returns r on r.order_item_id = i.order_item_id
group by 1, 2
having returned_quantity > purchased_quantity
