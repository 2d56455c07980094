SELECT * FROM fuel_revenue WHERE registration_sk IN (-3282714644247601167, 5108557407294062127)
