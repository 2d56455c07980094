SELECT v.*, r.billing_code
FROM fuel_volume v
JOIN registrations r ON r.registration_sk = v.registration_sk
