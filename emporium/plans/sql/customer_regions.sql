SELECT customer_id, customer_state,
       CASE WHEN customer_state IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'North'
            WHEN customer_state IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Northeast'
            WHEN customer_state IN ('DF','GO','MS','MT') THEN 'Center-West'
            WHEN customer_state IN ('ES','MG','RJ','SP') THEN 'Southeast'
            WHEN customer_state IN ('PR','RS','SC') THEN 'South' END AS region,
       strip_accents(customer_city) AS customer_city_folded
FROM (SELECT DISTINCT * FROM customers)
