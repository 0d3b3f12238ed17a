-- uses: load_products
-- Each cleaned trade name and ingredient with the least ingredient it stands for.
SELECT upper(trim(written, ' ')) AS term, min(nullif(upper(trim(ingredient, ' ')), '')) AS ingredient
FROM (SELECT unnest([trade_name, ingredient]) AS written, ingredient FROM load_products)
WHERE trim(written, ' ') <> ''
GROUP BY ALL
