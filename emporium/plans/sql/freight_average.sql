SELECT AVG(freight_value) AS average_freight_paid FROM order_items
