-- uses: pair_tables
SELECT *, if(c > 0, (a / (a + b)) / (c / (c + d)), NULL) AS prr, if(least(b, c, d) > 0, a * d / (b * c), NULL) AS ror,
       ror / exp(1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_low,
       ror * exp(1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0))) AS ror_high
FROM pair_tables
WHERE a >= 3
