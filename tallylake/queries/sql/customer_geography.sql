SELECT customerkey AS customer_key,
       trim(customername, ' ') AS customer_name,
       upper(trim(gender, ' ')) AS customer_gender,
       upper(trim(maritalstatus, ' ')) AS customer_marital_status,
       r.geographykey AS geography_key,
       trim(city, ' ') AS city,
       trim(r.region, ' ') AS region,
       trim(country, ' ') AS country
FROM dimcustomertable c
LEFT JOIN dimregiontable r ON r.geographykey = c.geographykey
