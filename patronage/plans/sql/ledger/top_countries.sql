SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INT AS country_rank, country,
       count(*) AS line_count, 100 * count(*) / (SELECT count(*) FROM invoice_lines) AS pct_of_lines
FROM invoice_lines WHERE country IS NOT NULL
GROUP BY country
QUALIFY country_rank <= 15
