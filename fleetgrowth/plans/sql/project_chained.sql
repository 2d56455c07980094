WITH t AS (
  SELECT contract_no,
         CAST(year(authorized_at) AS INTEGER) AS year,
         CAST(month(authorized_at) AS INTEGER) AS month,
         sum(CASE WHEN txn_type = 'PURCHASE' THEN amount ELSE 0 END) AS purchases
  FROM card_authorizations
  GROUP BY ALL
)
SELECT *, purchases * 0.0076 AS network_fee, purchases - purchases * 0.0076 AS purchases_after_fee FROM t
