-- The readable events of shipping_events, typed.
-- uses: readable_events
SELECT event_timestamp, ingestion_ts, event_id, ingestion_date,
       v['shipment_id'] AS shipment_id,
       v['order_id'] AS order_id,
       v['carrier'] AS carrier,
       v['shipping_status'] AS shipping_status,
       v['estimated_delivery_date']::DATE AS estimated_delivery_date,
       v['shipped_timestamp']::TIMESTAMP AS shipped_timestamp,
       v['delivered_timestamp']::TIMESTAMP AS delivered_timestamp
FROM readable_events
WHERE topic_name = 'shipping_events'
