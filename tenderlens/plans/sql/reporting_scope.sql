-- uses: dated_notices
SELECT * FROM dated_notices WHERE buyer_country IS NOT NULL
