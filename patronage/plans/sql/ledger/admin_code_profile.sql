WITH admin AS (
    SELECT stock_code, description, count(*) AS n FROM invoice_lines
    WHERE stock_code IN ('POST', 'DOT', 'M', 'm', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST',
                         'ADJUST2', 'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002', 'B')
    GROUP BY ALL
), codes AS (
    SELECT stock_code, sum(n) AS n,
           coalesce(any_value(description ORDER BY n DESC, description), 'N/A') AS top_description
    FROM admin GROUP BY stock_code
    UNION ALL
    SELECT 'ALL', coalesce(sum(n), 0), NULL FROM admin
)
SELECT stock_code, n::BIGINT AS line_count,
       100 * n / (SELECT nullif(count(*), 0) FROM invoice_lines) AS pct_of_lines, top_description
FROM codes
