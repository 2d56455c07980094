SELECT * FROM fleet_customers WHERE tax_id = '12345679000131'
