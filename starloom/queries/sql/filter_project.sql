SELECT ship_id AS shipment_key, ship_date AS shipped_on, ship_mode AS carried_by
FROM typed_shipments WHERE depot = 'Naskby' AND ship_mode IN ('courier', 'air')
