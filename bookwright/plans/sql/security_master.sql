WITH v AS (
    SELECT entity_id, as_of_date, u.name, u.value
    FROM position_history, unnest([{'name': 'security_name', 'value': security_name}, {'name': 'cusip', 'value': cusip},
                                   {'name': 'symbol', 'value': symbol}, {'name': 'asset_class', 'value': asset_class}]) AS t(u)
    WHERE u.value IS NOT NULL
), latest AS (
    SELECT entity_id, name, min(value) AS value
    FROM (SELECT * FROM v QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY entity_id, name))
    GROUP BY ALL
), price AS (
    SELECT entity_id, as_of_date AS price_date, min(price) AS price
    FROM (SELECT entity_id, as_of_date, price FROM position_history WHERE price IS NOT NULL
          QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY entity_id))
    GROUP BY ALL
), held AS (
    SELECT entity_id, min(as_of_date) AS first_held, max(as_of_date) AS last_held FROM position_history GROUP BY 1
)
SELECT h.*, p.price, p.price_date,
       (SELECT value FROM latest l WHERE l.entity_id = h.entity_id AND name = 'security_name') AS security_name,
       (SELECT value FROM latest l WHERE l.entity_id = h.entity_id AND name = 'cusip') AS cusip,
       (SELECT value FROM latest l WHERE l.entity_id = h.entity_id AND name = 'symbol') AS symbol,
       (SELECT value FROM latest l WHERE l.entity_id = h.entity_id AND name = 'asset_class') AS asset_class
FROM held h LEFT JOIN price p USING (entity_id)
