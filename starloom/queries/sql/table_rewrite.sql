SELECT regexp_replace(raw_id, '[Ss][Hh][Pp]_', '', 'g') AS ship_id, ship_date::VARCHAR AS ship_date,
       ship_mode, depot
FROM typed_shipments
