-- One row per panel row and amount that has a ratio.
-- uses: panel
WITH amounts AS (
    UNPIVOT (
        SELECT ein, tax_year,
               COLUMNS('(_revenue|_expense|_assets|_liabilities)$|^(current_|minus|officer_[0-4])')
        FROM panel
    ) ON COLUMNS(* EXCLUDE (ein, tax_year)) INTO NAME field_name VALUE amount
)
SELECT part.ein, part.tax_year, part.field_name,
       IF(whole.amount = 0, sign(part.amount), greatest(-1, least(1, part.amount / whole.amount)))
           AS ratio
FROM amounts AS part
JOIN amounts AS whole
    ON (whole.ein, whole.tax_year) = (part.ein, part.tax_year)
    AND whole.field_name = CASE
        WHEN part.field_name LIKE 'minus%' THEN 'current_endowment'
        WHEN regexp_full_match(part.field_name, 'officer_[0-4]') THEN 'officer_0'
        ELSE 'total_' || string_split(part.field_name, '_')[-1] END
WHERE part.field_name NOT IN (whole.field_name, 'net_assets')
