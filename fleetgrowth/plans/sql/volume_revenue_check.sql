SELECT v.registration_sk, r.billing_code, v.reference_date,
       sum(v.volume) AS volume, sum(v.liters) AS liters, sum(fr.revenue_total) AS revenue
FROM fuel_volume v
JOIN fuel_revenue fr ON fr.registration_sk = v.registration_sk AND fr.reference_date = v.reference_date
JOIN registrations r ON r.registration_sk = v.registration_sk AND r.billing_code = '1000000'
WHERE v.fuel_type IS NOT NULL AND v.fuel_type <> 'Others'
GROUP BY ALL
