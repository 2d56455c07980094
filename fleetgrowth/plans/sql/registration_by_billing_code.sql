SELECT * FROM registrations WHERE billing_code = '1000000'
