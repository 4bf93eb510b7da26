-- Pickup dates from text, else the UTC date of the booking.
SELECT shipment_id, coalesce(coalesce(
         CASE WHEN regexp_full_match(trim(pickup_date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(pickup_date_text), '%Y-%m-%d')::DATE END,
         CASE WHEN regexp_full_match(trim(pickup_date_text), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(pickup_date_text), '%Y/%m/%d')::DATE END,
         CASE WHEN regexp_full_match(trim(pickup_date_text), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(trim(pickup_date_text), '%d.%m.%Y')::DATE END), (booked_at AT TIME ZONE 'UTC')::DATE) AS pickup_date FROM shipments
