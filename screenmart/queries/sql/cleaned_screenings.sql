-- Every raw screening with clean values, duplicates included.
WITH forms AS (FROM screening_raw)
FROM {{cleaned_forms}}
