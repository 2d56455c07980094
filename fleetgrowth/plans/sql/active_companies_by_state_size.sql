SELECT state, CASE WHEN size_code = 'Micro' THEN CASE WHEN CASE WHEN size_code = 'Micro' AND ((length(left(legal_name, 2)) > 0 AND regexp_full_match(left(legal_name, 2), '[0-9]+')) OR (length(right(legal_name, 2)) > 0 AND regexp_full_match(right(legal_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END = 'MEI' THEN 'MEI' ELSE 'ME' END ELSE size_code END AS final_size,
       count(*) AS companies,
       count(*) FILTER (WHERE CASE WHEN size_code = 'Micro' AND ((length(left(legal_name, 2)) > 0 AND regexp_full_match(left(legal_name, 2), '[0-9]+')) OR (length(right(legal_name, 2)) > 0 AND regexp_full_match(right(legal_name, 2), '[0-9]+'))) THEN 'MEI' ELSE 'não MEI' END = 'MEI') AS sole_traders,
       sum(share_capital) AS share_capital
FROM company_register
WHERE status = 'Active'
GROUP BY ALL
